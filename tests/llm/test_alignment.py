"""Token alignment against a direct walk over the token ends of each text."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from canteenwatch.llm.alignment import ByteTokenizer, PieceModel, TokenAligner
from canteenwatch.llm.tables import stored

TEXTS = ["the canteen kept every sample", "the canteen", "", None, "a", "a", "  two  spaces \n\n and\ttabs ", "日本語 \U0001f600 é",
         "▁ is no space", "<s> plain </s> <|endoftext|>", "\x00", "word" * 3000, " " * 3000, "the\r\nend"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(paths, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(paths[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    sizes = [len(token) for token in ByteTokenizer(paths[0]).tokens]
    linked, rows = {}, {}
    for number, text in enumerate(texts):
        if not text or "▁" in text:
            rows[number] = (0, 0, 0, "")
            continue
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        ends = []
        for tokens, size in ((a, sizes.__getitem__), (b, lambda i: 1 if other.is_byte(i)
                                                      else len(other.id_to_piece(i).replace("▁", " ").encode()))):
            total, at = 0, {}
            for i, token in enumerate(tokens):
                total += size(token)
                at[total] = i
            ends.append(at)
        groups, last = [], (0, 0)
        linked[number] = []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            cut = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, x[i:j])) for x, i, j in zip((a, b), last, cut)))
            linked[number].append((a[cut[0] - 1], b[cut[1] - 1]))
            last = cut
        rows[number] = (len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(link for links in linked.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return {number: row[:3] + (row[2], sum(counts[x] == best[x[1]] for x in linked.get(number, ())),
                               sum(counts[x] for x in linked.get(number, ())), row[3]) for number, row in rows.items()}


def test_alignment_equals_direct_walk(spark, tokenizers):
    aligner = TokenAligner(ByteTokenizer(tokenizers[0]), PieceModel(tokenizers[1]))
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    aligned = stored(aligner.align(docs.repartition(3)), "aligned")
    rated = aligner.rate_links(aligned, aligner.link_counts(aligned))
    assert {row[0]: tuple(row[1:]) for row in rated.collect()} == expected(tokenizers, TEXTS)


def test_no_documents(spark, tokenizers):
    aligner = TokenAligner(ByteTokenizer(tokenizers[0]), PieceModel(tokenizers[1]))
    aligned = stored(aligner.align(spark.createDataFrame([], "doc_id long, text string")), "aligned")
    assert aligner.rate_links(aligned, aligner.link_counts(aligned)).collect() == []
