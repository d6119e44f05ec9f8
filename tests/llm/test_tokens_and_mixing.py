"""Token ids against the tokenizer's own library, mixes, licences, personal data, pages."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagloom.llm import licences, mixing, personal, pieces, urls

TEXTS = ["", " a", "a  b ", "\ta\nb", "   x", "ﬁ ½ é", "<s>x</s><unk>", "a" * 3000, " " * 100,
         "你好世界，这是一个测试 梦", "😀 x😀😀\0y", "The (brown) fox's 12,345.67\n\n  def f(x):\n    return x"]


def test_ids_equal_the_library_and_decode(documents, model):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choices("etaoin shrdlu.\n", k=rng.randint(0, 400))) for _ in range(200)]
    docs = documents([*enumerate(texts), (None, None)])
    encoded = pieces.encode_documents(docs, model)
    decoded = pieces.decode_documents(encoded, model, into="decoded").collect()
    expected = SentencePieceProcessor(model_file=model).encode(texts)
    assert len(decoded) == len(texts) + 1
    for row in decoded:
        assert row.token_ids == ([] if row.doc_id is None else expected[row.doc_id])
        assert row.decoded == (row.text or "")
    checked = pieces.check_documents(docs.select("doc_id", "text"), model).collect()
    assert {r.doc_id for r in checked if r.round_trip} == {*range(len(texts)), None}
    assert all(r.token_ids == ([] if r.doc_id is None else expected[r.doc_id]) for r in checked)
    assert pieces.encode_documents(documents([]), model).count() == 0


def test_words_are_indexed_in_parts(model, monkeypatch):
    vocabulary = pieces.load_vocabulary(model)
    whole = [x.tolist() for x in pieces.encode_texts(TEXTS, vocabulary)]
    monkeypatch.setattr(pieces, "INDEX_CHARS", 5)
    monkeypatch.setattr(pieces, "MAX_PAIRS", 10)
    assert [x.tolist() for x in pieces.encode_texts(TEXTS, vocabulary)] == whole
    broken = pa.array([whole[1], [], None, [vocabulary.byte_ids[200]]], pa.list_(pa.int32()))
    assert pieces.decode_batch(broken, vocabulary).to_pylist() == [" a", "", "", "\ufffd"]


def test_mix_reaches_its_targets(spark, documents):
    rng = random.Random(7)
    words = {"news": "vote party minister law".split(), "code": "return import class def".split()}
    rows = [(i, " ".join(rng.choice([*words["news" if i % 4 else "code"], "the", "and"]) for _ in range(50)))
            for i in range(400)]
    labels = spark.createDataFrame([(i, "news" if i % 4 else "code") for i in range(200)] + [(None, "news"), (7, None)],
                                   "doc_id long, domain string")
    docs = documents([*rows, (900, None), (901, "")])
    mixed = mixing.mixing_rates(docs, labels, {"news": 0.5, "code": 0.5})
    assert mixed.count() == 402 and mixed.where("rate < 0").count() == 0
    news, code = mixed.agg(F.sum(
        F.col("p_news") * F.col("tokens") * F.col("rate")), F.sum(
        F.col("p_code") * F.col("tokens") * F.col("rate"))).first()
    assert news == pytest.approx(code, rel=0.01) and code == pytest.approx(100 * 50, rel=0.02)
    kept = mixing.keep_mixed(docs, labels, {"news": 0.5, "code": 0.5}, headroom=0.02)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {i for i in range(0, 400, 4)} <= ids and 150 < len(ids) < 260
    assert mixing.mixing_rates(docs, labels.limit(0), {"news": 1.0}).where("rate = 1").count() == 402
    assert mixing.keep_mixed(documents([]), labels, {"news": 1.0}).count() == 0


def test_unreachable_targets_are_approached(spark):
    # Every document is at least one tenth of domain 0, so no mix can hold less of it.
    rows = spark.createDataFrame([(100, 0.1, 0.9), (100, 0.5, 0.5)], "tokens long, p0 double, p1 double")
    rates = [r.rate for r in rows.select(mixing.fit_rates(rows, [0.0, 140.0]).alias("rate")).collect()]
    assert rates[0] > 1 and rates[1] == 0


def test_licences_need_their_sentences_in_order(documents):
    bsd = [licences.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary", "names")]
    wrapped = "# " + licences.SENTENCES["mit-grant"].replace("software and", "\n# software and") + "\n# " \
        + licences.SENTENCES["mit-keep"]
    rows = {1: None, 2: "", 3: "some text\nLicensed under CC BY-NC 4.0.", 4: " ".join(bsd), 5: "\n".join(bsd[:3]),
            6: " ".join([bsd[1], bsd[0], bsd[2]]), 7: wrapped, 8: "A licence to print money.",
            9: licences.SENTENCES["mpl-grant"] + " Released under the MIT License."}
    got = {r.doc_id: r.licences for r in licences.licence_report(documents(rows.items())).collect()}
    assert got == {1: [], 2: [], 3: ["CC-BY-NC-4.0"], 4: ["BSD-3-Clause"], 5: ["BSD-2-Clause"], 6: [],
                   7: ["MIT"], 8: [], 9: ["MIT", "MPL-2.0"]}
    for name, sentence in licences.SENTENCES.items():
        assert any(hint in sentence.lower() for hint in licences.HINTS) or name.startswith("cc-"), name


def test_holders_and_versions_of_licences(documents):
    bsd = [licences.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary", "names")]
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} License"
    by = "\nas published by the Free Software Foundation"
    later = "\nversion {} of the License, or (at your option) any later version."
    # The holders are made up for the test.
    rows = [("\n".join(bsd).replace("<holder>", "Example Inc."), "BSD-3-Clause"),
            ("\n".join(bsd).replace("<holder>", "the Université of\nX"), "BSD-3-Clause"),
            (gnu.format("program", "Affero General Public") + by + ", either" + later.format(3), "AGPL-3.0-or-later"),
            (gnu.format("library", "Lesser General Public") + by + "; either" + later.format(2.1), "LGPL-2.1-or-later"),
            (gnu.format("program", "General Public") + by + "; either" + later.format(3), "GPL-3.0-or-later"),
            (gnu.format("program", "General Public") + " version 2" + by + ".", "GPL-2.0-only"),
            ("CC0 1.0 Universal\n\nStatement", "CC0-1.0"),
            ("To the extent possible under law, A. Writer has waived all copyright and related or neighboring "
             "rights to Some Tables.", "CC0-1.0"),
            ("This is free and unencumbered software released into the public domain.\n\nAnyone", "Unlicense"),
            ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
             "CC-BY-SA-3.0"),
            ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
             "CC-BY-ND-4.0"),
            ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0")]
    docs = documents([(i, text) for i, (text, _) in enumerate(rows)])
    got = {r.doc_id: r.licences for r in licences.licence_report(docs).collect()}
    assert got == {i: [licence] for i, (_, licence) in enumerate(rows)}


def test_personal_spans(documents):
    # All numbers and addresses are made up for the test.
    rows = {1: None, 2: "", 3: "é😀 a@b.com_foo@bar.com", 4: "1.2.3.4.5.6.7.8 300.1.1.1",
            5: "call 555 123 4567", 6: "part 555 123 4567", 7: "GB82 WEST 1234 5698 7654 32",
            8: "GB82 WEST 1234 5698 7654 33", 9: "4111 1111-1111 1111 x 4111111111111112",
            10: "+1 (407) 555-7710.", 11: "x" * 100_000 + "@y.z", 12: "a@b.c " * 3000}
    got = {r.doc_id: r.spans for r in personal.personal_report(documents(rows.items())).collect()}
    assert got[12].count("email") == 3000 and got[12].endswith("email:17994:17999")
    del got[12]
    assert got == {1: "", 2: "", 3: "email:3:10,email:10:22", 4: "ip:0:7,ip:8:15", 5: "local_phone:5:17", 6: "",
                   7: "account:0:27", 8: "", 9: "card:0:19", 10: "phone:0:17", 11: "email:0:100004"}


def test_accounts_end_where_their_country_says(documents):
    # All numbers are made up for the test or taken from public examples.
    account = "DE89 3704 0044 0532 0130 00"
    rows = {1: f"{account} Please pay", 2: f"{account} BIC", 3: f"{account} 250 EUR", 4: f"{account}1",
            5: f"{account}, GB82WEST12345698765432 NO93 8601 1117 947 OSLO"}
    got = {r.doc_id: r.spans for r in personal.personal_report(documents(rows.items())).collect()}
    assert got == {1: "account:0:27", 2: "account:0:27", 3: "account:0:27", 4: "",
                   5: "account:0:27,account:29:51,account:52:70"}


def test_long_secrets_are_found(documents):
    # The secret is made up for the test.
    rows = [(1, "token: " + "a1b2" * 50), (2, "a1b2" * 50)]
    got = {r.doc_id: r.spans for r in personal.personal_report(documents(rows)).collect()}
    assert got == {1: "secret:7:207", 2: ""}


def test_pages_follow_rules_then_reputation(spark):
    rows = [(i, f"https://bad.spam.net/{i}", "x") for i in range(40)]
    rows += [(100 + i, f"http://Good.site{i % 4}.net?q", "x") for i in range(40)]
    rows += [(200, "http://a.org/es/1"), (201, "http://a.Example.org/es/1#x"), (202, "http://notexample.org/es/1"),
             (203, None), (204, "no scheme"), (205, "http://new.spam.net/")]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, 0) for i in range(30)] + [(100 + i, 1) for i in range(40)] + [(9999, 1), (None, 0)],
                                     "page_id long, good int")
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages, outcomes, rules).collect()}
    assert got[35] == ("bad.spam.net", "/35", None, "block")
    assert got[100] == ("good.site0.net", "", None, "allow")
    assert got[200] == ("a.org", "/es/1", "org/", "allow")
    assert got[201] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[202][2:] == ("org/", "allow")
    assert got[203] == got[204] == ("", "", None, "allow")
    assert urls.judge_pages(pages.limit(0), outcomes, rules).count() == 0
    assert urls.judge_pages(pages, outcomes.limit(0), {}).where("verdict = 'allow'").count() == len(rows)


def test_sites_under_a_shared_suffix_are_judged_apart(spark):
    hosts = ["bad.spam.co.uk"] * 40 + [f"www.site{i % 20}.co.uk" for i in range(80)] + ["new.spam.co.uk", "new.site1.co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 40)) for i in range(120)], "page_id long, good int")
    got = {r.host: r.verdict for r in urls.judge_pages(pages, outcomes, {}).collect()}
    assert got["new.spam.co.uk"] == "block" and got["new.site1.co.uk"] == "allow"
