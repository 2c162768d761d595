"""Secrets, licences, personal data and toxicity. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from panelcast.llm import license_scan, license_texts, personal_data, secret_scan, toxicity
from panelcast.session import new_run_dir

DOCS = "doc_id long, text string, findings string, digest int, n_chars long"
HEX = "0123456789abcdef01234567"


def rows(*texts):
    return [(i, t, "clash", 7, None if t is None else len(t)) for i, t in enumerate(texts)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_ledger_finds_secrets_with_code_point_offsets(spark):
    docs = spark.createDataFrame(
        rows(f'é Token = "{HEX}"', "password: abc", None, "", "AKIA" + "Q7" * 8 + " AKIA12", f"x{HEX}"), DOCS
    )
    found = by_id(secret_scan.scan_history(docs, new_run_dir(spark, "test-ledger")))
    spans = {i: [(f["kind"], f["start"], f["end"]) for f in r["findings"]] for i, r in found.items()}
    assert spans[0] == [("assign", 2, 35), ("hex", 11, 35)]
    assert spans[1] == spans[2] == spans[3] == []
    assert spans[4] == [("access", 0, 20)]
    assert spans[5] == [("hex", 1, 25)]


def test_only_unseen_pairs_of_text_and_rule_are_scanned(spark):
    ledger = new_run_dir(spark, "test-ledger")
    old = spark.createDataFrame(rows("secret=abcdef", "secret=abcdef", "clean"), DOCS)
    secret_scan.scan_history(old, ledger, secret_scan.RULES[:2])
    assert spark.read.parquet(ledger).count() == 2
    secret_scan.scan_history(old, ledger, secret_scan.RULES[:2])
    assert spark.read.parquet(ledger).count() == 2
    newer = (*secret_scan.RULES[:2], secret_scan.Rule("clean", 1, "clean"))
    found = by_id(secret_scan.scan_history(old, ledger, newer))
    again = spark.read.parquet(ledger).where("array_contains(rules, 'clean@1')").collect()
    assert [r["rules"] for r in again] == [["clean@1"], ["clean@1"]]
    assert [f["kind"] for f in found[0]["findings"]] == ["assign"] == [f["kind"] for f in found[1]["findings"]]
    assert [f["kind"] for f in found[2]["findings"]] == ["clean"]


def test_findings_of_former_rule_versions_are_left_out(spark):
    ledger = new_run_dir(spark, "test-ledger")
    docs = spark.createDataFrame(rows("one two", "two"), DOCS)
    old = (secret_scan.Rule("a", 1, "one"), secret_scan.Rule("b", 1, "two"))
    secret_scan.scan_history(docs, ledger, old)
    found = by_id(secret_scan.scan_history(docs, ledger, (secret_scan.Rule("a", 2, "one two"), old[1])))
    assert [(f["kind"], f["start"], f["end"]) for f in found[0]["findings"]] == [("a", 0, 7), ("b", 4, 7)]
    assert [f["kind"] for f in found[1]["findings"]] == ["b"]


def test_masking_keeps_rows_columns_and_clean_texts(spark):
    docs = spark.createDataFrame(rows("a token=abcdefg b", None, "", "clean", "clean"), DOCS)
    masked = by_id(secret_scan.mask_secrets(docs, new_run_dir(spark, "test-ledger")))
    assert [masked[i]["text"] for i in range(5)] == ["a [assign] b", None, "", "clean", "clean"]
    assert masked[0]["n_chars"] == 12 and masked[0]["findings"] == "clash" and masked[0]["digest"] == 7


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", "\n  > ", " "])
@pytest.mark.parametrize("headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]])
def test_a_private_key_is_masked_as_a_whole(line_end, headers):
    # The keys are made up for the test.
    body = ["MIIEexample+/" + "Ab3/" * 12 + "xyz"] * 5 + ["Qm9n" * 2 + "Zg=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"

    def mask(text):
        (found,) = [f for f in secret_scan.find_secrets(text) if f[2] == "private_key"]
        return text[: found[0]] + "[private_key]" + text[found[3] :]

    assert mask("a " + line_end.join([begin, *headers, *body, end]) + "\nrest.") == "a [private_key]\nrest."
    assert mask("a " + line_end.join([begin, *headers, *body]) + "\nThe rest.") == "a [private_key]\nThe rest."
    assert mask(f"Files with {begin} hold a key.") == "Files with [private_key] hold a key."


def test_masking_leaves_nothing_of_a_private_key(spark):
    # The key is made up for the test.
    key = "-----BEGIN PRIVATE KEY-----\n" + ("Ab3/" * 16 + "\n") * 9 + "Zg==\n-----END PRIVATE KEY-----"
    masked = by_id(secret_scan.mask_secrets(spark.createDataFrame(rows(f"x\n{key}\ny"), DOCS), new_run_dir(spark, "test-ledger")))
    assert masked[0]["text"] == "x\n[private_key]\ny"


def test_licenses_match_in_any_spelling(spark):
    mit = dict(license_texts.KNOWN_TEXTS[-2:-1])["MIT"]
    reworded = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Example").replace("SUBLICENSE", "sub-licence").replace(",", " ")
    docs = spark.createDataFrame(
        rows(reworded, "Some text.\n\nreleased under the M.I.T. license\nReleased under the MIT Licence!", None, "", "Copyright 2020"),
        DOCS,
    )
    found = license_scan.find_licenses(docs, license_scan.known_digests(spark)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [(0, 0, "MIT"), (1, 3, "MIT")]


def test_whole_licenses_match_with_other_line_breaks(spark):
    files = sorted((Path(license_texts.__file__).parent / "licenses").glob("*.txt"))
    names = [f.stem for f in files]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= {*names}
    texts = [f.read_text() for f in files]
    texts += [re.sub(r"(?<=[a-z,])\n[ \t]*(?=[a-z])", " ", t) for t in texts]
    texts += [t.split("END OF TERMS AND CONDITIONS")[0] for t in texts[: len(files)]]
    found = license_scan.find_licenses(spark.createDataFrame(rows(*texts), DOCS), license_scan.known_digests(spark))
    assert {r["doc_id"]: r["license"] for r in found.where("line = 0").collect()} == dict(enumerate(names * 3))


def test_license_scan_stays_out_of_python(spark, sf_small):
    plan = license_scan.document_licenses(spark, sf_small)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def literal_personal_data(text):
    """The base patterns applied as they are written."""

    def digits(s):
        return re.sub("[^0-9]", "", s)

    kinds = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and personal_data.luhn_valid(digits(s))),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    return sorted((m.start(), k, m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0]))


def test_base_patterns_equal_their_literal_form():
    rng = random.Random(5)
    pieces = ["a", "b_", "@", "@", ".", ".", "-", " ", "é", "+1", "12", "255", "4111111111111111", "300", "(", ")", "0", "7"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 24)))
        assert personal_data.base_spans(text) == literal_personal_data(text), text


def test_long_runs_are_scanned_in_linear_time():
    for unit in ("a", "1", "1.", "@", "a@", "+1 ", "a."):
        personal_data.candidates(unit * (400_000 // len(unit)))


def test_a_long_text_of_all_kinds_takes_seconds():
    # Invented addresses and numbers.
    unit = "a@b.cc 212-555-0187, 10.0.0.1, +1 212 555 0187, 4111111111111111, 4111.1111.1111.1111, 8[.]8[.]8[.]8, jo (at) b.cc "
    found = personal_data.candidates(unit * 8000)
    assert len(found) == 8 * 8000 and sum(c.base for c in found) == 4 * 8000


def test_the_classifier_accepts_further_spans_by_their_surroundings(spark):
    # Invented numbers of each kind: strict ones teach what stands around personal data.
    strict = {"phone": "+1 212-555-0{}", "card": "4111111111111111", "ip": "10.2.0.{}", "email": "jo{}@b.com"}
    loose = {"phone": "212-555-0{}", "card": "4111.1111.1111.{}", "ip": "10[.]2[.]0[.]{}", "email": "jo{} (at) b.com"}
    near = {"phone": "please call ", "card": "credit card ", "ip": "server address ", "email": "contact mail "}
    texts = [near[k] + s.format(100 + i) + " today" for i in range(60) for k, s in strict.items()]
    true = [near[k] + s.format(1000 + i if k == "card" else 100 + i) + " today" for i in range(20) for k, s in loose.items()]
    false = ["order part " + s.format(1000 + i if k == "card" else 100 + i) + " now" for i in range(60) for k, s in loose.items()]
    docs = spark.createDataFrame(rows(*texts, *true, *false), DOCS)

    found = by_id(personal_data.find_personal_data(docs))
    accepted = [bool(found[i]["spans"]) for i in range(len(texts), len(found))]
    assert accepted == [True] * len(true) + [False] * len(false)

    # The same without the votes of the words around.
    each = [c for text in (*texts, *true, *false) for c in personal_data.candidates(text)]
    posterior = personal_data.label_model(sorted(Counter(tuple(c.votes[:2]) for c in each).items()))
    weights = personal_data.fit_classifier([c.features for c in each], [posterior[tuple(c.votes[:2])] for c in each])
    without = [weights[c.features].sum() + weights[-1] > 0 for c in each if not c.base]
    assert len(without) == len(accepted) and without != accepted


def test_personal_data_keeps_base_spans_and_handles_odd_rows(spark):
    texts = ["write to jo@example.org now", None, "", "call 212-555-0187 phone", "no data", "call 212-555-0187 phone"]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows(*texts), DOCS)))
    assert [(s["kind"], s["start"], s["end"]) for s in found[0]["spans"]] == [("email", 9, 23)]
    assert found[1]["spans"] == found[2]["spans"] == found[4]["spans"] == []
    assert found[3]["spans"] == found[5]["spans"]


def test_label_model_trusts_labelers_that_agree():
    votes = [((1, 1, 1), 400), ((0, 0, 0), 500), ((1, 1, 0), 60), ((0, 0, 1), 70), ((1, 0, -1), 5)]
    posterior = personal_data.label_model(votes)
    assert posterior[1, 1, 0] > 0.9 and posterior[0, 0, 1] < 0.1


def test_words_around_a_span_change_its_probability():
    def votes(text):
        (found,) = personal_data.candidates(text)
        return tuple(found.votes)

    near, far, alone = votes("call 212-555-0187"), votes("order 212-555-0187"), votes("212-555-0187")
    assert (near[2], far[2], alone[2]) == (1, 0, -1)
    sure_near, sure_far = votes("call +1 212-555-0187"), votes("see +1 212-555-0187")
    posterior = personal_data.label_model([(sure_near, 300), (sure_far, 100), (near, 60), (far, 240), (alone, 20)])
    assert posterior[near] > posterior[alone] + 0.05 > posterior[far] + 0.1


def test_toxicity_learns_words_and_finds_their_sentences():
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        words = [["The green boat", "A long road", "We sat"][rng.randrange(3)] + f" w{rng.randrange(50)}" for _ in range(12)]
        if i % 5 == 0:
            for at in rng.sample(range(12), 3):
                words[at] += " blorgface"
        texts.append(". ".join(words))
        labels.append(int(i % 5 == 0))
    model = toxicity.fit_model(texts[:400], labels[:400], 0.2)
    scores = [model.score(t) for t in texts[400:]]
    assert all((s >= toxicity.THRESHOLD) == bool(y) for s, y in zip(scores, labels[400:], strict=True))
    text = "The green boat. You blorgface. We sat."
    assert [text[a:b] for a, b, _ in model.locate(text, 0.3)] == [" You blorgface"]
    assert model.score(None) == model.score("") == 0


def test_toxicity_without_labels_of_both_kinds():
    for labels in ([0, 0], [1, 1]):
        assert toxicity.fit_model(["a", "b"], labels, 0.1).score("A clean sentence. " * 3000) < 0.01


def test_toxicity_on_documents_it_never_learnt_from(spark, sf_mid):
    scored = by_id(toxicity.document_toxicity(spark, sf_mid))
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    held = [(labels[i], r["predicted"]) for i, r in scored.items() if r["held_out"] and i in labels]
    caught = sum(p for y, p in held if y)
    assert caught >= 0.6 * sum(y for y, _ in held) and sum(p for y, p in held if not y) <= 0.03 * len(held)


@pytest.mark.parametrize(
    "operator",
    [
        lambda s, d: secret_scan.scan_history(d, new_run_dir(s, "test-ledger")),
        lambda s, d: secret_scan.mask_secrets(d, new_run_dir(s, "test-ledger")),
        lambda s, d: license_scan.find_licenses(d, license_scan.known_digests(s)),
        lambda s, d: personal_data.find_personal_data(d),
    ],
)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_no_findings_digest_is_that_of_nothing(spark, sf_small):
    found = secret_scan.document_secrets(spark, sf_small).where("n_assign + n_access + n_hex = 0").first()
    assert found["base_sha256"] == hashlib.sha256(b"").hexdigest()
