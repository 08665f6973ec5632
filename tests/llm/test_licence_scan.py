"""Licences in changed spelling are recognised, other texts are not."""

from fieldveil.llm import licence_scan
from fieldveil.llm.licence_texts import TEXTS, long_texts

SCHEMA = "doc_id long, text string, license string, digest int"


def test_licences_and_notices(spark):
    mit = TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Example Person\n\n" + mit), (2, mit.upper().replace("\n", "  \n ")),
        (3, mit.replace("sublicense", "sub-license").replace("COPYRIGHT HOLDERS", "copyright owners")),
        (4, "Some words.\nLicensed under the Apache License, Version 2.0."), (5, "released under the mit licence"),
        (6, "This work is licensed under the GNU General Public License, version 3.\nmore"),
        (7, "Licensed under CC BY-NC 4.0."), (8, mit + " And more."), (9, None), (10, ""), (11, " \n..."),
        (12, TEXTS["BSD-3-Clause"]), (12, TEXTS["BSD-3-Clause"]), (None, "Licensed under GPLv2"), (13, "The MIT is a school"),
        (14, TEXTS["0BSD"]), (15, TEXTS["ISC"])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = licence_scan.find_licences(docs, licence_scan.known_licences(spark)).collect()
    assert sorted((r.doc_id or 0, r.license, r.line) for r in found) == [
        (0, "GPL-2.0", 0), (1, "MIT", 0), (2, "MIT", 0), (3, "MIT", 0), (4, "Apache-2.0", 2), (5, "MIT", 0),
        (6, "GPL-3.0", 1), (7, "CC-BY-NC-4.0", 0), (12, "BSD-3-Clause", 0), (12, "BSD-3-Clause", 0), (14, "0BSD", 0),
        (15, "ISC", 0)]


def test_long_texts_headers_and_claims(spark):
    gnu = ("# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU {} Public\n"
           "# License as published by the Free Software Foundation,\n# either version 3 of the License, or (at your option)\n"
           "# any later version.\n#\n# More.")
    apache = '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file'
    rows = [(licence, text.upper()) for licence, text in long_texts()]
    rows += [("GPL-3.0", gnu.format("General")), ("AGPL-3.0", gnu.format("Affero General")), ("Apache-2.0", apache),
             ("MIT", "Copyright (c) 2020 Example Person. Licensed under the MIT License."),
             ("MIT", "(c) Example Inc., MIT License\nmore"), ("MIT", "Copyright 1999, MIT\n" + TEXTS["MIT"]),
             ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licence_scan.find_licences(docs, licence_scan.known_licences(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, licence) for i, (licence, _) in enumerate(rows)}
    assert len({tuple(r) for r in found}) == len(found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert licence_scan.find_licences(docs, licence_scan.known_licences(spark)).count() == 0
