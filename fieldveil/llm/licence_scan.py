"""Recognise licence texts by the digest of their canonical form.

A text is brought to a canonical form in which copies of one licence agree: case,
punctuation, white space and lines with a copyright claim do not count, and
equivalent spellings are made one.  Its digest is then joined to the digests of
known licences.  The whole text of a document is looked up, and each of its lines
as a text of its own, since documents often end with a line that names their
licence.  The header of a source file is looked up as a paragraph, however its
lines are broken.

Null and empty texts, and rows whose canonical form is empty, match nothing.
Repeated rows are reported each, rows without an id too, and an empty table gives
an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents
from fieldveil.llm.licence_texts import HEADER_STARTS, HEADERS, NAMES, OPENINGS, TEXTS, long_texts

#: Spellings that mean the same in a licence, in lower case without punctuation.
SPELLINGS = (
    (r"\blicence(s|d)?\b", "license$1"), (r"\bsub license", "sublicense"), (r"\bnon infringement\b", "noninfringement"),
    (r"\bcopyright owners?\b", "copyright holder"), (r"\bcopyright holders\b", "copyright holder"),
    (r"\borganisation", "organization"), (r"\band or\b", "or"), (r"\bversion (?=\d)", ""), (r"\bv(?=\d)", ""),
    (r"^(this|the) (work|software|project|text|document|code|file) is ", ""), (r"\bunder the\b", "under"),
    (r"\bterms of (the )?", ""),
)
#: A text that any of them changes holds one of these.
SPELLED = ("licence", "sub license", "non infring", "copyright", "organisation", "and or", "version ", " v", "under the",
           "terms of ", "work is ", "software is ", "project is ", "text is ", "document is ", "code is ", "file is ")
#: A copyright claim at the start of a line, up to a notice that follows on it.
CLAIMS = (r"(?m)^\W*(copyright\b(?=\W*(\(c\)|©|\d|by\b))|\(c\)|©|all rights reserved).*?"
          r"(?=\b(?:(?:this|the) \w+ is )?(?:licen[sc]ed|released|distributed|available) under\b|\bspdx-license-identifier\b"
          r"|(?<=[.,;:|–-] )(?:the )?(?:apache|mit|isc|bsd|[23]-clause|mozilla|gnu)\b.*\blicen[sc]e|$)")
#: No header has more words, so none has more lines.
HEADER_LINES = 60


def _plain(text: Column) -> Column:
    """Lines in lower case, without punctuation and copyright claims."""
    text = F.lower(text)
    claimed = text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("all rights")
    return F.regexp_replace(F.when(claimed, F.regexp_replace(text, CLAIMS, "")).otherwise(text), r"[^\p{L}\p{N}\n]+", " ")


def _whole(plain: Column) -> Column:
    """The lines of a plain text as one."""
    return F.trim(F.regexp_replace(F.replace(plain, F.lit("\n"), F.lit(" ")), " {2,}", " "))


def _digests(texts: DataFrame) -> DataFrame:
    """`texts` with the digest of their column `text` in its place, one spelling for words that mean the same."""
    text = F.col("text")
    spelled = reduce(lambda column, pair: F.regexp_replace(column, *pair), SPELLINGS, text)
    changed = reduce(lambda found, word: found | text.contains(word), SPELLED, text.startswith("v"))
    return texts.withColumn("digest", F.sha2(F.when(changed, spelled).otherwise(text), 256)).drop("text")


def known_licences(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that come with the library."""
    notices = [(licence, opening + name) for licence, names in NAMES.items() for name in names for opening in OPENINGS
               if opening or " " in name]
    return spark.createDataFrame([*TEXTS.items(), *long_texts(), *HEADERS, *notices], "license string, text string")


def _headers(plain: Column, lines: Column) -> Column:
    """(line, text) of each paragraph of several lines that begins like a file header."""
    def header(line: Column, at: Column) -> Column:
        rest = F.array_join(F.transform(F.slice(lines, at + 1, HEADER_LINES), lambda line: F.trim(line)), "\n")
        text = F.split(rest, "\n\n")[0]
        begins = reduce(lambda found, start: found | F.trim(line).startswith(start), HEADER_STARTS, F.lit(False))
        # A first line that is a notice by itself is found as a line.
        several = text.contains("\n") & (F.trim(line) != HEADER_STARTS[0])
        return F.when(begins, F.when(several, F.struct((at + 1).alias("line"), _whole(text).alias("text"))))

    some = plain.contains("free software") | plain.contains("source code form") | plain.contains(HEADER_STARTS[0])
    none = F.array().cast("array<struct<line:int,text:string>>")
    return F.when(some, F.filter(F.transform(lines, header), lambda found: found.isNotNull())).otherwise(none)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, line) for each text or line of `docs` that equals one of `known` (license, text).

    `line` counts from 1; it is 0 where the whole text is the licence.
    """
    digests = _digests(known.select("license", _whole(_plain(F.col("text"))).alias("text"))).distinct()
    docs = docs.where("text is not null").select("doc_id", _plain(F.col("text")).alias("plain"))
    # A one-line text is looked up once, as a whole.
    lines = F.split("plain", "\n")
    texts = F.when(F.size(lines) == 1, F.array(F.trim("plain"))).otherwise(
        F.concat(F.array(_whole(F.col("plain"))), F.transform(lines, lambda line: F.trim(line))))
    texts = F.transform(texts, lambda text, at: F.struct(at.alias("line"), text.alias("text")))
    texts = F.explode(F.concat(texts, _headers(F.col("plain"), lines))).alias("found")
    return (_digests(docs.select("doc_id", texts).select("doc_id", "found.line", "found.text").where("text != ''"))
            .join(digests, "digest").select("doc_id", "license", "line"))


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state, to decide what may be used for training."""
    return find_licences(documents(spark, data_dir), known_licences(spark))
