"""Find credentials in documents through a trigram inverted index.

Each rule is a regular expression.  The literal text that any match must hold
gives the rule a Boolean query over trigrams, such as
`(pas AND ass AND ssw ...) OR (tok AND oke AND ken)`.  The index holds one
posting (trigram, document) for every trigram that some query names.  Postings
are intersected per document, and only the documents that satisfy a rule's
query are searched with its expression.  A rule without mandatory trigrams,
such as a long run of hexadecimal digits, searches every document.

A null text counts as empty and holds no secrets.  Repeated rows each get their
own result row, a null id is kept, and an empty table gives an empty result.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents, packed, row_key, stored, unpacked

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_KEY_NAME = "[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
#: What stands between the lines of a key, also where it is quoted or held by a string of a program.
_KEY_GAP = r"""(?:[\s>#*|"'+]|\\+[nr])++"""
#: A private key up to its last line or, where that is missing, to the end of its headers and base64 lines.
PRIVATE_KEY = (f"-----BEGIN {_KEY_NAME}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_NAME}"
               rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\n\\]{{0,99}}?"
               rf"(?={_KEY_GAP}(?:[A-Za-z0-9+/]{{40}}|[A-Z][A-Za-z-]+: )))*+(?:{_KEY_GAP}[A-Za-z0-9+/]{{40,}}+=*+)*+"
               rf"(?:{_KEY_GAP}[A-Za-z0-9+/]++=*+(?=[\x20\t\r\"']*(?:[\n\\]|\Z)))?+)")

# The first three kinds are the base set; the others are well-known credential formats.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)
BASE_KINDS = 3
MOST_BRANCHES = 512


def _literal_paths(tree) -> list[tuple[str | None, ...]]:
    """Every way through a parsed expression: its literal characters, None where other text may stand."""
    paths: list[tuple[str | None, ...]] = [()]
    for op, arg in tree:
        if op is sre.LITERAL:
            steps = [(chr(arg).lower(),)]
        elif op is sre.SUBPATTERN:
            steps = _literal_paths(arg[3])
        elif op is sre.BRANCH:
            steps = [path for branch in arg[1] for path in _literal_paths(branch)]
        elif op is sre.MAX_REPEAT and arg[0] == 0 and arg[1] == 1:
            steps = [(), *_literal_paths(arg[2])]
        elif op is sre.MAX_REPEAT and arg[0] == arg[1] and arg[0] <= 8:
            steps = [path * arg[0] for path in _literal_paths(arg[2])]
        else:
            steps = [(None,)]
        paths = list(dict.fromkeys(a + b for a in paths for b in steps))
        if len(paths) > MOST_BRANCHES:
            return [(None,)]
    return paths


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams, lower-cased, of which any match holds at least one whole set; empty if there are none."""
    clauses = set()
    for path in _literal_paths(sre_parser.parse(pattern)):
        runs = ["".join(run) for literal, run in groupby(path, lambda c: c is not None) if literal]
        clauses.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def trigram_postings(docs: DataFrame, key: Column, text: Column, trigrams: list[str]) -> DataFrame:
    """The inverted index of `trigrams`: a row (trigram, key) for each document that holds one."""
    return (docs.select(key.alias("key"), F.lower(text).alias("lower"))
            .select("key", F.explode(F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.col("lower").contains(g)))
                    .alias("trigram")))


def candidates(postings: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """Intersect the postings: (key, rules), rules being the bits of the queries that the document satisfies."""
    terms = [(rule, n, trigram, 1 << bit, (1 << len(clause)) - 1)
             for rule, clauses in queries.items() for n, clause in enumerate(clauses)
             for bit, trigram in enumerate(sorted(clause))]
    terms = postings.sparkSession.createDataFrame(terms, "rule int, clause int, trigram string, bit long, full long")
    return (postings.join(F.broadcast(terms), "trigram")  # as many rows as the rules have trigrams
            .groupBy("key", "rule", "clause", "full").agg(F.bit_or("bit").alias("found"))
            .where("found = full")
            .groupBy("key").agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules")))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Array of (start, kind, end) of the rule's matches, in code points.

    The text between the matches and the matches alternate, so the running sum
    of their lengths gives every position.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    spans = "array<struct<start:int,kind:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"),
                        F.when(F.length(part["value"]) >= rule.least, F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(parts, start, add, lambda seen: seen["spans"])


def _scanned(docs: DataFrame, id_column: str, text_column: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, text, spans): each row of `docs` with the sorted spans of all rules."""
    rows = packed(docs)
    text = F.coalesce(F.col("row").getField(text_column), F.lit(""))
    rows = rows.select("row", text.alias("text"), row_key(F.col("row").getField(id_column), text).alias("key"))
    queries = {n: query for n, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for t in clause})
    found = stored(candidates(trigram_postings(rows, F.col("key"), F.col("text"), trigrams), queries),
                   "secret-candidates")
    rows = rows.join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = []
    for n, rule in enumerate(rules):
        if n in queries:
            search = F.coalesce(F.col("rules"), F.lit(0)).bitwiseAND(F.lit(1 << n)) != 0
        else:
            run = rule.pattern.removesuffix("+") + f"{{{rule.least},}}" if rule.pattern.endswith("]+") else rule.pattern
            search = F.col("text").rlike(run)
        spans.append(F.when(search, _spans(F.col("text"), n, rule)).otherwise(none))
    return rows.select("row", "text", F.array_sort(F.flatten(F.array(*spans))).alias("spans"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """`kind:start:end` of every span, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of the base spans, and all spans as text.

    Spans are `kind:start:end` in code points, ordered by start, then by the order of the rules.
    """
    scanned = _scanned(docs.select(id_column, text_column), id_column, text_column, rules)
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, n)) for n in range(BASE_KINDS)]
    counts = [count.alias(f"n_{rule.kind}") for count, rule in zip(counts, rules)]
    return scanned.select(F.col("row").getField(id_column).alias(id_column), *counts,
                          F.sha2(_listed(base, rules), 256).alias("base_sha256"),
                          _listed(F.col("spans"), rules).alias("spans"))


def redact_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length_column: str = "n_chars", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with every secret replaced by a placeholder; all rows and other columns stay.

    `length_column`, where there is one, follows the new text.  Texts without secrets, null ones too, are unchanged.
    """
    scanned = _scanned(docs, id_column, text_column, rules)
    spans, text = F.col("spans"), F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        parts = F.when(span["start"] >= seen["at"], F.concat(seen["parts"], F.array(gap, F.lit(REDACTED))))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.coalesce(parts, seen["parts"]).alias("parts"))

    clean = F.aggregate(spans, start, cut, lambda seen: F.concat(
        F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
    changed = {text_column: F.when(F.size(spans) > 0, clean).otherwise(F.col("row").getField(text_column))}
    if length_column in docs.columns:
        changed[length_column] = F.when(F.size(spans) > 0, F.length(clean)).otherwise(
            F.col("row").getField(length_column))
    return unpacked(scanned, docs, **changed)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, so that none is learnt by a model."""
    return find_secrets(documents(spark, data_dir))
