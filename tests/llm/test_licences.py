"""Licences that stand together, are marked, announced or headed by their titles."""

from tagloom.llm import licences


def test_each_occurrence_counts_for_one_licence(documents):
    two = "\n\n".join(licences.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary"))
    three = two + "\n\n" + licences.SENTENCES["bsd-names"]
    long_name = three.replace("<holder>", "the " + "very " * 120 + "long company, Inc.")
    mit = licences.SENTENCES["mit-grant"] + "\n\n" + licences.SENTENCES["mit-keep"]
    rows = [
        (two, ["BSD-2-Clause"]), (three, ["BSD-3-Clause"]), (long_name, ["BSD-3-Clause"]),
        (f"{two}\n\nPart two\n\n{three}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (f"{three}\n\nPart two\n\n{two}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (f"{three}\n\n{mit}\n\n{three}", ["BSD-3-Clause", "MIT"]),
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: Made-Up-1.0\n", []),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("## License\n\nAll files are released under the terms of the Apache License, Version 2.0.\n", ["Apache-2.0"]),
        ("Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0"]),
        ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("He is licensed under the state's rules to print money. " * 30_000, []),
    ]
    got = licences.licence_report(documents(list(enumerate(text for text, _ in rows)))).collect()
    assert {r.doc_id: sorted(r.licences) for r in got} == {i: want for i, (_, want) in enumerate(rows)}
