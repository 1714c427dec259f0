"""Operators on the text of documents, against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from tabprep.llm import byte_pairs, exact_copies, packing, personal_data, secrets, similar_documents
from tabprep.llm.corpus import tokenizer_file
from tabprep.llm.spans import spell

SCHEMA = "doc_id long, text string, id string, rest int, row_no int, spans string"
LONG = "one two three four five six seven eight nine ten " * 400


def table(spark, texts):
    """Documents whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    return [(1, None), (2, ""), (3, " \n\t "), (4, "Ça va? It's 12 o'clock…  ok"), (4, "Ça va? It's 12 o'clock…  ok"),
            (None, "no id"), (6, LONG), (7, "a" * 3000), (8, "😀 <|endoftext|> İSTANBUL ΑΣ.")]


def test_packing_keeps_every_id_in_place(spark, odd_texts):
    from tokenizers import Tokenizer

    model = tokenizer_file("word_bpe_49k.json").decode("utf-8")
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(table(spark, odd_texts), model, capacity=256).collect()
    for doc, text in odd_texts:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted({(r.piece, r.start, r.ids) for r in rows if r.doc_id == doc})
        assert np.frombuffer(b"".join(bytes(p[2]) for p in pieces), "<u4").tolist() == want
        assert [p[1] for p in pieces] == list(range(0, len(want), 256))
    places = {}
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 256
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(table(spark, []), model).count() == 0


def test_packer_wastes_little_on_sizes_like_those_of_documents():
    tokens = np.random.default_rng(3).lognormal(6.3, 1, 4000).astype(int) + 1
    sizes = [min(2048, t - start) for t in tokens.tolist() for start in range(0, t, 2048)]
    packer = packing.SumOfSquaresPacker(2048)
    for size in sorted(sizes, reverse=True):
        packer.place(size)
    assert packer.sequences <= 1.01 * sum(sizes) / 2048


def test_byte_pairs_match_the_library_and_decode_back(spark, odd_texts):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(table(spark, odd_texts), ranks), ranks).collect()
    assert len(rows) == len(odd_texts)
    for row, (doc, text) in zip(rows, odd_texts):
        assert row.doc_id == doc
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded).decode("utf-8") == (text or "")


def test_exact_copies(spark):
    long = "x" * 5000
    texts = [(5, "same text"), (3, "sametext"), (4, " same text "), (9, None), (8, ""), (1, long + "a"), (2, long + "b"), (7, long + " a"),
             (6, "alone"), (6, "alone"), (None, "zz"), (11, "same"), (12, "y" * 32), (13, "y" * 33), (14, "y" * 32)]
    got = sorted(exact_copies.find_exact_copies(table(spark, texts)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    groups = {}
    for doc, text in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    of = {doc: (plain, members) for plain, members in groups.items() for _, doc in members}
    assert len(got) == len(texts)
    for row in got:
        plain, members = of[row.doc_id]
        assert (row.keep_id, row.group_size) == (min(members)[1], len(members))
        assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_copies.drop_exact_copies(table(spark, texts))
    assert kept.columns == table(spark, []).columns and kept.count() == len(groups)
    assert exact_copies.find_exact_copies(table(spark, [])).count() == 0


def test_similar_documents(spark):
    words = [f"w{i}" for i in range(100)]
    near = words[:50] + ["changed"] + words[51:]
    far = words[:30] + [f"v{i}" for i in range(70)]
    texts = [(10, " ".join(words)), (3, " ".join(near).upper()), (7, " ".join(far)), (5, None), (6, "  "), (8, "a b"), (9, "A\nb"),
             (2, " ".join(words)), (2, " ".join(words))]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.group_similar_documents(table(spark, texts)).collect()}
    assert got == {(10, 96, 2), (3, 96, 2), (2, 96, 2), (7, 96, 7), (5, 0, 5), (6, 0, 6), (8, 1, 8), (9, 1, 8)}
    kept = similar_documents.drop_similar_documents(table(spark, texts))
    assert sorted({r.doc_id for r in kept.collect()}) == [2, 5, 6, 7, 8]
    assert similar_documents.group_similar_documents(table(spark, [])).count() == 0


def test_similar_documents_link_through_rows_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join(words[:50] + ["changed"] + words[51:])
    named = similar_documents.group_similar_documents(table(spark, [(None, text), (5, text), (7, near)])).collect()
    assert {(r.doc_id, r.component_id) for r in named} == {(None, 5), (5, 5), (7, 5)}
    kept = similar_documents.drop_similar_documents(table(spark, [(None, text), (5, text), (7, near)])).collect()
    assert {r.doc_id for r in kept} == {None, 5}
    unnamed = similar_documents.group_similar_documents(table(spark, [(None, text), (9, near), (None, "other words")])).collect()
    assert {(r.doc_id, r.component_id) for r in unnamed} == {(None, 9), (9, 9), (None, None)}


# Made-up credentials and personal data in the forms that the rules look for.
SPANS = [
    (1, "my Password = 'hunter22x' and token: abc"), (2, "AKIA" + "B" * 16 + " then AKIA12"), (3, "é " + "0af" * 9 + "." + "ab1" * 8),
    (4, None), (5, ""), (6, "mail me: jo.e+x@mail.example.com_y@b.org, +1 (456) 555-2186."), (7, "ip 10.0.0.255 or 1.2.3.256 5.6.7.8.9.10.11.12"),
    (8, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"), (9, "IBAN GB82 WEST 1234 5698 7654 32 bank"), (None, "secret=abcdef99"), (11, "1." * 20000),
]


def test_secret_spans(spark):
    rows = secrets.find_secrets(table(spark, SPANS)).select("doc_id", spell("spans").alias("s")).collect()
    assert {r.doc_id: r.s for r in rows if r.s} == {
        1: "assign:3:24", 2: "access:0:20", 3: "hex:2:29,hex:30:54", None: "assign:0:15"}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(table(spark, SPANS)).collect()}
    assert masked[1] == "my [secret]' and token: abc" and masked[4] is None and masked[5] == "" and masked[3] == "é [secret].[secret]"


def test_mandatory_strings():
    assert secrets.mandatory_strings("(abc|de?f)[0-9]+ghi") == [{"ghi"}]
    assert secrets.mandatory_strings("(?i)API_?key=") == [{"apikey=", "api_key="}]
    assert secrets.mandatory_strings("[0-9a-f]{24,}") == []


def test_personal_data_spans(spark):
    rows = personal_data.find_personal_data(table(spark, SPANS)).select("doc_id", "spans", spell("spans").alias("s")).collect()
    found = {r.doc_id: r.s for r in rows if r.s and r.doc_id != 3}
    assert found[6] == "email:9:32,email:32:40,phone:42:59"
    assert found[7] == "ip:3:13,ip:27:34,ip:35:45"
    assert found[8] == "card:5:24" and found[9].startswith("iban:5:")
    scores = {s.kind: s.score for r in rows if r.doc_id in (6, 8) for s in r.spans}
    assert scores["card"] == pytest.approx(0.9) and scores["phone"] == pytest.approx(0.6)


def test_tokenizer_folder_can_be_named():
    assert tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]) == tokenizer_file("word_bpe_49k.json")
