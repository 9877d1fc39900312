"""Filter audit, quality ranking and tokenizer alignment against plain versions of the same rules.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import alignment, bpe, filter_audit, quality_ranking
from millrace.llm.jobs import REPEAT_FILTER, TEXT_FILTERS

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS, PIECES = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string"


def mixed_texts() -> list[str | None]:
    random.seed(11)
    parts = ["word", "Word", "WORD", "é", "中文", "𝔘x", "#", "|", "a", "b", "longer" * 15, "longer" * 15 + "s", "\x00", "1999", "<s>", "<0x0A>", "<|endoftext|>"]
    gaps = [" ", " ", " ", "  ", "\n", "\t", "　", "\x85"]
    texts = ["".join(random.choice(parts) + random.choice(gaps) for _ in range(random.randrange(1, 300))) for _ in range(80)]
    return [*texts, *texts[:20], "", "", None, "   ", "x", "x" * 5000, "word " * 40_000, "a ▁ b", " ", "\n"]


def test_text_counts_match_regular_expressions():
    texts = mixed_texts()
    counts = filter_audit.count_texts(pa.array(texts), *filter_audit.transducer("#$%&*|"))
    for text, got in zip(texts, zip(*counts, strict=True), strict=True):
        text = text or ""
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
        assert got == (len(text), len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)))


def test_words_with_equal_hashes_are_compared():
    data = np.frombuffer(b"ab cd ab " + b"x" * 70 + b" " + b"x" * 69 + b"y", np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 80]), np.array([2, 5, 8, 79, 150])
    words = filter_audit.Spans(data, starts, ends, np.zeros(5, np.int64))
    words.hashes[:] = 7
    assert sorted(filter_audit.first_uses(words).tolist()) in ([0, 1, 3, 4], [1, 2, 3, 4])


def audited(rows: list[tuple], labels: dict[int, tuple]) -> dict:
    """Apply all orders of the filters one document at a time."""
    smallest, failed, want = {}, [], {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    for doc_id, text, part in rows:
        text = text or ""
        words = text.encode().split()
        rules = [len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text)]
        rules.append(doc_id is not None and smallest[text] < doc_id)
        failed.append((part or "", {x for x, failing in zip("ABCDE", rules, strict=True) if failing}, *labels.get(doc_id, (0, 0))))
    for part in {x[0] for x in failed}:
        own, all_removed = [x for x in failed if x[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                all_removed[name] += len(gone)
                failing = sum(name in x[1] for x in own)
                want[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(x[1] == {name} for x in own), sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone),
                ]
        for (found, order, step), row in want.items():
            if found == part:
                row.append(all_removed[order[step - 1]])
    return want


def test_filter_audit(spark):
    texts = [x for x in mixed_texts() if not x or re.fullmatch(r"[^\x1c-\x1f\x85　]*", x)]
    rows = [(i % 90 if i % 17 else None, x, ["en", "de", None, ""][i % 4]) for i, x in enumerate(texts * 3)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(60)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], f"{DOCS}, lang string, n_words string")
    marks = spark.createDataFrame([*((i, int(q), int(t)) for i, (q, t) in labels.items()), (None, 1, 1), (70, None, None), (1, 1, 0)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks, TEXT_FILTERS, REPEAT_FILTER).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == audited(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_quality_ranking_on_held_out_texts(spark):
    random.seed(6)
    plain = ["".join(random.choices("abcdefghijklmnop", k=random.randrange(2, 9))) for _ in range(400)]
    texts, good = [], []
    for i in range(600):
        text = random.choices(plain, k=random.randrange(30, 200))
        good.append(i % 3 != 0)
        if not good[-1]:
            damage = [lambda x: f"{x}$$", str.upper, lambda x: plain[0], lambda x: f"{x} |"][i % 4]
            text[10:] = [damage(x) if random.random() < 0.7 else x for x in text[10:]]
        texts.append(" ".join(text))
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, ""), (None, "a b"), (5, texts[5])], DOCS).selectExpr("*", "'x' AS score", "1 AS good")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_ranking.train_from_tables(docs, labels, 0.3)
    got = quality_ranking.score_quality(docs, model).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 604
    assert np.mean([(scores[i] >= 0.3) == good[i] for i in range(400, 600)]) > 0.97
    assert scores[600] == scores[601] and 0 <= scores[600] <= 1


def test_quality_ranking_learns_from_every_share(spark, monkeypatch):
    """The texts are made up: bad ones are in capitals."""
    monkeypatch.setattr(quality_ranking, "SHARE", 50)
    used, fit = spark.sparkContext.accumulator(0), quality_ranking._fit_share

    def counted(*settings):
        run = fit(*settings)

        def count(table):
            used.add(len(table))
            return run(table)

        return count

    monkeypatch.setattr(quality_ranking, "_fit_share", counted)
    docs = spark.createDataFrame([(i, f"some words {i} and more" if i % 2 else f"SOME WORDS {i} AND MORE") for i in range(300)], DOCS)
    model = quality_ranking.train_from_tables(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality"))
    assert used.value == 300
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in quality_ranking.score_quality(docs, model).collect())


def test_quality_texts_are_described_before_any_join(spark, monkeypatch):
    plans, described = [], quality_ranking._described

    def seen(texts):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return described(texts)

    monkeypatch.setattr(quality_ranking, "_described", seen)
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(10)], DOCS)
    quality_ranking.train_from_tables(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality"))
    assert len(plans) == 1 and "Join" not in plans[0]


def test_quality_threshold_is_the_quantile_of_bad_texts():
    random = np.random.default_rng(1)
    good = np.arange(1000) % 2 == 0
    rows = random.normal(0, 1, (1000, 3)) + good[:, None] * 4
    scores = quality_ranking.fit(rows, good, 0.5, 0.4).scores(rows)
    assert (scores < 0.4).sum() == 500
    one_class = quality_ranking.fit(rows[good], good[good], 0.01)
    assert (one_class.scores(rows) > 0.5).all()


def aligned_plainly(rows: list[tuple]) -> Counter:
    """Merge the token ends of each text one by one, with the libraries' own ids."""
    import sentencepiece
    import tiktoken

    a_library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    b_library = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def ends(parts: list[bytes]) -> list[int]:
        return np.cumsum([len(x) for x in parts]).tolist()

    found, counts = [], Counter()
    for doc_id, text in rows:
        a, b = (a_library.encode_ordinary(f" {text}"), b_library.encode(text)) if text else ([], [])
        spelled = [b_library.id_to_piece(i) for i in b]
        spelled = [bytes([int(x[3:5], 16)]) if b_library.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, spelled, strict=True)]
        if not text or b"".join(spelled) != f" {text}".encode():
            found.append((doc_id, [], [], [], []))
            continue
        a_ends, b_ends = ends([a_library.decode_single_token_bytes(i) for i in a]), ends(spelled)
        cuts = sorted(set(a_ends) & set(b_ends))
        group = lambda ids, at: [[i for i, end in zip(ids, at, strict=True) if low < end <= high] for low, high in zip([0, *cuts], cuts, strict=False)]
        groups = [f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in zip(group(a, a_ends), group(b, b_ends), strict=True)]
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        counts.update(links)
        found.append((doc_id, a, b, groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return Counter(
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest(groups))
        for doc_id, a, b, groups, links in found
    )


@pytest.mark.parametrize("broadcast_pairs", [1 << 20, 20])
def test_alignment(spark, broadcast_pairs):
    rows = [(i if i % 9 else None, x if x is None or len(x) < 20_000 else x[:20_000]) for i, x in enumerate(mixed_texts())]
    rows.append(rows[3])
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], f"{DOCS}, row int, n_a string")
    got = alignment.align_tokenizers(docs, RANKS, PIECES, broadcast_pairs).collect()
    assert Counter(map(tuple, got)) == aligned_plainly(rows)


@pytest.mark.parametrize("widths", [((1,), (1,)), ((3, 1), (1, 3)), ((200,), (1,)), ((1, 2, 3), (2, 2, 5, 1))])
def test_alignment_of_long_groups(widths):
    ends = [np.cumsum(np.tile(x, 600 // sum(x) * 10)) for x in widths]
    whole = min(ends[0][-1], ends[1][-1])
    a, b = (np.append(x[x < whole], whole) for x in ends)
    links = alignment.align(a, b)
    cuts = np.union1d(a, b)
    assert sorted(zip(links.a.tolist(), links.b.tolist(), strict=True)) == list(zip(np.searchsorted(a, cuts).tolist(), np.searchsorted(b, cuts).tolist(), strict=True))
    assert a[links.closes_a].tolist() == b[links.closes_b].tolist() == np.intersect1d(a, b).tolist()


def test_reports_on_empty_tables(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels, TEXT_FILTERS, REPEAT_FILTER).count() == 0
    assert quality_ranking.score_quality(docs, quality_ranking.train_from_tables(docs, labels)).count() == 0
    assert alignment.align_tokenizers(docs, RANKS, PIECES).count() == 0
