import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from estatelens.llm.token_alignment import common_ends, token_groups, token_links

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    """Made-up texts with odd spaces, scripts and strings of special tokens."""
    rng = random.Random(2)
    words = ["house", "Straße", "naïve", "don't", "x=1;", "<s>", "<|endoftext|>", "\t", "\n", "", " ", "東京都",
             "🏠", "a" * 90, "12,500.75", "\x00", " ", "é", "\r\n", "...", "unbelievable!", "\x1c", "'ll"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(300)]
    return made + ["", None, " ", "  ", "a ", "\n  b", "already ▁ marked", "tokens " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def tokens():
    """Ids and bytes of each token, from whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    assert set(byte_of) == set(ByteLevel.alphabet())

    def both(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        return [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in a], [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in zip(b, pieces)]
    return both


def brute_force(text, both):
    """Groups and links of one text, byte by byte."""
    a, b = both(text) if text else ([], [])
    if any(b"".join(x for _, x in side) != (" " + (text or "")).encode() for side in (a, b)):
        return [], []
    owners = [[k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
    links = sorted(set(zip(*owners)))
    groups, held = [], ([], [])
    for at in range(len(owners[0])):
        for side, owner, to in zip((a, b), owners, held):
            if at == 0 or owner[at] != owner[at - 1]:
                to.append(side[owner[at]][0])
        if all(at + 1 == len(o) or o[at] != o[at + 1] for o in owners):
            groups.append(held)
            held = ([], [])
    return groups, [(a[i][0], b[j][0]) for i, j in links]


def test_same_as_comparing_bytes(spark, tokens):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(*r, "") for r in rows], "doc_id long, text string, a string").repartition(3)
    want = {i: brute_force(t, tokens) for i, t in rows}
    holders = Counter(p for _, links in want.values() for p in set(links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)

    got = {r.doc_id: r for r in token_groups(df, *PATHS).collect()}
    assert len(got) == len(rows)
    for i, (groups, _) in want.items():
        cut = lambda ids, ends: [ids[s:e] for s, e in zip([0, *ends], ends)]
        assert list(zip(cut(got[i].a, got[i].a_groups), cut(got[i].b, got[i].b_groups))) == groups, rows[i]

    for r in token_links(df, *PATHS).collect():
        groups, links = want[r.doc_id]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(r)[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links)), rows[r.doc_id]


def test_common_ends_of_any_lists():
    rng = random.Random(3)
    for _ in range(2000):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab")
        both = sorted({*a} & {*b})
        of_a, of_b = common_ends(a, b)
        assert of_a.tolist() == [a.index(x) + 1 for x in both]
        assert of_b.tolist() == [b.index(x) + 1 for x in both]
    assert [len(x) for x in common_ends([], [])] == [0, 0]


def test_repeated_and_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two"), (3, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_links, r.count_sum) for r in token_links(df, *PATHS).collect()), key=str)
    assert got == [(1, 1, 2), (1, 1, 2), (3, 0, 0), (None, 1, 1)]
    assert token_links(df.limit(0), *PATHS).collect() == token_groups(df.limit(0), *PATHS).collect() == []
