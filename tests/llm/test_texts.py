"""Operators on single texts, against brute force, a public library or held-out accuracy."""

import math
import os
import random
import re
from collections import Counter

from tokenizers import Tokenizer

from cadastra.llm import language, language_model, personal_data
from cadastra.llm.bpe import VOCABULARY, Codec, encode_documents, read_vocabulary
from cadastra.llm.personal_data import exact_spans, find_in_documents, learn, mask_documents, written

ODD = [None, "", " \n\t ", "a", "é日本 🎉\x00", "x" * 5_000, "word " * 3_000, "same", "same"]


def test_bpe_equals_the_tokenizers_library(documents):
    library, codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), Codec(read_vocabulary())
    rng = random.Random(5)
    alphabets = ["ab", "the and\n\t ", "12 'sre\x1c\x85", "é日ñ🎉՘ 1", "aA "]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.choice([1, 9, 200]))) for _ in range(2_000)]
    texts += [t or "" for t in ODD] + ["a<|endoftext|> b"]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text
    rows = {r.doc_id: r.ids for r in encode_documents(documents(ODD), read_vocabulary()).collect()}
    assert rows == {i: codec.encode(t or "") for i, t in enumerate(ODD)}
    assert encode_documents(documents([]), read_vocabulary()).count() == 0


def test_scores_against_exact_counts(documents, monkeypatch):
    texts = ["The cat sat", "the cat\tSAT down", "É x"] * 3 + ODD
    seen, rest = documents(texts[:12]), documents(texts)
    scores = {}
    for size in (1 << 20, 16):  # the whole filter at once, then in many parts
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 8)
        scores[size] = {r.doc_id: r for r in language_model.score(rest, language_model.train(seen)).collect()}
    assert scores[16] == scores[1 << 20]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for words in tokens[:12] for w in words)
    below = math.log10(sum(counts.values()) + len(counts) + 1)
    for i, words in enumerate(tokens):
        row = scores[16][i]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(row.base_score, sum(math.log10(counts[w] + 1) - below for w in words), rel_tol=1e-9)
        assert row.score <= 0 and math.isfinite(row.score)
    nothing = language_model.score(documents(["a b"]), language_model.train(documents([]))).first()
    assert (nothing.n_tokens, nothing.n_known, nothing.score) == (3, 0, 0)


def test_languages_of_held_out_texts(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet").where("lang is not null and text is not null")
    model = language.fit(table.where(~language.is_held_out(table.doc_id)))
    asked = table.where(language.is_held_out(table.doc_id))
    rows = language.identify(asked, model).join(asked.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0


def test_texts_without_a_language(documents):
    labelled = documents(["the house", "das Haus", *ODD], lang=["en", "de"] + [None] * len(ODD))
    rows = {r.doc_id - 2: r for r in language.identify(labelled, language.fit(labelled)).collect()}
    assert [rows[i].lang_pred == "und" for i in range(3)] == [True] * 3 and rows[3].lang_pred in ("en", "de")
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang for r in language.fill_language(labelled).collect()} == {"en", "de"}
    assert language.identify(documents(["a"]), language.fit(documents([]))).first().lang_pred == "und"
    assert [(r.text, r.lang) for r in language.fill_language(documents(["a", "1", None])).collect()] == [("a", "und")]


def test_documents_are_kept_by_their_predicted_language(documents):
    # The last text is one letter that Java 17 does not know as such yet.
    table = documents(["the house", "das Haus", "12", "\U00031350"], lang=["en", "de", "en", None])
    predicted = {r.doc_id: r.lang_pred for r in language.identify(table, language.fit(table)).collect()}
    kept = {r.doc_id: r.lang for r in language.fill_language(table).collect()}
    assert kept == {0: "en", 1: "de", 3: predicted[3]} and predicted[2] == "und" != predicted[3]


def test_personal_data_in_usual_form():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(5_000):
        text = "".join(rng.choice(rng.choice(["a@.b-", "12.3.", "é \n%+"])) for _ in range(40))
        want = [(*m.span(), "email") for m in email.finditer(text)]
        want += [(*m.span(), "ip") for m in address.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in exact_spans(text) if s[2] in ("email", "ip")] == sorted(want)
    assert written(exact_spans("é 4539 1488 0343 6467, +1 (212) 555-0100")) == "card:2:21,phone:23:40"


def test_personal_data_that_the_classifier_adds(documents):
    # Made-up contact data.
    texts = [f"call +1 (212) 555-01{i:02} or a{i}@mail.example.com" for i in range(30)] + [
        "call (212) 555-0100 now", "on 2024-01-05 10", "invoice 100 200 3000", "mail jo (at) host (dot) com", *ODD]
    table = documents(texts)
    rows = {r.doc_id: r for r in find_in_documents(table).collect()}
    assert [rows[i].spans for i in range(30, 34)] == ["phone:5:19", "", "", "email:5:27"]
    assert all(r.spans == "" for i, r in rows.items() if i >= 34) and len(rows) == len(texts)
    masked = {r.doc_id: r.text for r in mask_documents(table).collect()}
    assert masked[0] == "call <PHONE> or <EMAIL>" and [masked[i] for i in range(34, len(texts))] == ODD
    assert set(learn(documents([]))) == {"email", "phone", "card"}


def test_personal_data_next_to_other_numbers_and_in_national_forms(documents):
    # Made-up card and phone numbers.
    known = [f"from +1 (212) 555-01{i:02} with 4539148803436467" for i in range(30)]
    found = {
        "on 7536784127813050 4845168114407329 it": "on <CARD> <CARD> it",
        "4539 1488 0343 6467 4556 7375 8689 9855": "<CARD> <CARD>",
        "12 4539 1488 0343 6467": "12 <CARD>",
        "le 06 12 34 56 78 ou 06.12.34.56.78.": "le <PHONE> ou <IP>.",
        "an 030 1234567, (030) 1234567, 0171/1234567": "an <PHONE>, <PHONE>, <PHONE>",
        "al 612 34 56 78 y 91 123 45 67": "al <PHONE> y <PHONE>",
    }
    kept = ["7536784127813051 4845168114407320", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0", "05.12.24 10.30", "60 70 80 90 10", "2024 1234567"]
    masked = {r.doc_id: r.text for r in mask_documents(documents([*found, *kept, *known])).collect()}
    assert [masked[i] for i in range(len(found) + len(kept))] == [*found.values(), *kept]


def test_masking_sends_only_texts_that_may_hold_personal_data_to_python(documents, monkeypatch):
    search = personal_data.find

    def find(text, models):
        assert text != "nothing to see at all", "this text can hold no personal data"
        return search(text, models)

    monkeypatch.setattr(personal_data, "find", find)
    # Made-up contact data.
    texts = ["nothing to see at all", "to a@mail.example.com", "version 2", "mail jo (at) host (dot) com", "mail jo [at] host [dot] com", None]
    masked = {r.doc_id: r.text for r in mask_documents(documents(texts)).collect()}
    assert [masked[i] for i in range(6)] == [texts[0], "to <EMAIL>", "version 2", "mail <EMAIL>", "mail <EMAIL>", None]
