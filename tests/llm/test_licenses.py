import re
from textwrap import fill

from forecourt.llm.licenses import known_licenses, scan


def test_copies_match_whatever_their_spelling(spark, table, invented):
    known = {r.license_id: r.text for r in known_licenses(spark).collect()}
    mit = known["MIT"].replace("<year> <copyright holders>", "2031 A. Nobody")
    texts = {
        1: (mit.upper().replace('"', "``").replace(" ", "\n  "), None),  # the copyright line is torn apart
        2: (mit.upper().replace('"', "“").replace(",", " ,"), "MIT"),
        3: (mit.replace("License", "Licence").replace("sublicense", "sub-license"), "MIT"),
        4: (mit + " And one more condition.", None),
        5: (known["BSD-3-Clause"].replace("copyright holder ", "copyright owner "), "BSD-3-Clause"),
    } | {10 + i: (t, None) for i, t in enumerate(invented(5))}
    for width in range(40, 90):  # some lines begin with "copyright notice" or "copyright holders"
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
            title, *paragraphs = known[name].replace("1. ", "* ").replace("2. ", "* ").split("\n\n")
            texts[len(texts) + 100] = "\n\n".join(fill(p, width) for p in paragraphs), name
    rows = scan(table([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string"), known_licenses(spark)).collect()
    assert {r.doc_id: r.license_id for r in rows} == {i: name for i, (_, name) in texts.items()}


def test_respelt_copies_of_long_licences_match(spark, table):
    known = {r.license_id: r.text for r in known_licenses(spark).collect()}
    long = "Apache-2.0 Artistic-1.0-Perl CC0-1.0 GFDL-1.2-only GFDL-1.3-only GPL-1.0-only GPL-2.0-only GPL-3.0-only LGPL-2.0-only LGPL-2.1-only LGPL-3.0-only MPL-1.1 MPL-2.0".split()
    texts = []
    for name in long:
        title, *paragraphs = re.split(r"\n\s*\n", known[name].strip("\n"))
        for width in (48, 61, 70, 83):
            # Lines that name a holder stay lines of their own.
            wrapped = [p if re.search(r"(?i)\(c\)\s+(\d|<|year)|copyright \[", p) else fill(p, width) for p in paragraphs]
            texts.append((name, "\n\n".join([title, *wrapped]).upper().replace("LICENSE", "LICENCE").replace('"', "“")))
        texts.append((None, known[name] + " And one more condition."))
    rows = scan(table([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string"), known_licenses(spark)).collect()
    assert {r.doc_id: r.license_id for r in rows} == {i: name for i, (name, _) in enumerate(texts)}


def test_empty_tables(spark, table):
    none = table([], "doc_id long, text string")
    assert scan(none, known_licenses(spark)).count() == 0
    assert scan(table([(1, None)], "doc_id long, text string"), known_licenses(spark).limit(0)).first().license_id is None
