"""Token counts, token alignment and the conversation trie against plain computations.

All texts and chat turns are made up for these tests.
"""

import hashlib
import random
import tempfile
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almacen.llm import conversation_trie as trie
from almacen.llm import token_alignment as alignment
from almacen.llm import word_ids
from almacen.llm.jobs import conversation_trie_report, tokenizer_file
from almacen.llm.piece_tokens import PieceEncoder
from almacen.llm.token_counts import count_tokens
from almacen.llm.token_files import WordTokenizer

ODD = [
    (None, "no id"), (1, None), (2, ""), (3, " \t\n"), (4, "One  two\nthree"), (5, "One two three"), (5, "One two three"),
    (6, "é日😀" * 400), (7, "x" * 6000), (8, "<|endoftext|> <|EndOfText|> <s> </s> <0x41>"), (9, "▁ a"), (10, " lead  trail "),
    (11, "don't é é ② ﬁ \x00"), (12, " "), (13, "one two three"),
]
SCHEMA = "doc_id long, text string, n_tokens string"


def documents(spark, rows):
    """With a column of a name that an operator uses for itself."""
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, name):
    path = tokenizer_file(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    else:
        count = lambda text: len(SentencePieceProcessor(model_file=path).encode(text))
    found = count_tokens(documents(spark, ODD), path, tempfile.mkdtemp(prefix="counts-") + "/cache")
    want = Counter((i, len((t or "").encode()), count(t or "")) for i, t in ODD)
    assert Counter(map(tuple, found.collect())) == want


def test_stored_counts_are_used_and_extended(spark):
    cache, path = tempfile.mkdtemp(prefix="counts-") + "/cache", tokenizer_file("word_bpe_49k.json")
    first = count_tokens(documents(spark, ODD[:6]), path, cache).collect()
    held = spark.read.parquet(cache)
    assert held.count() == held.select("digest").distinct().count() == 4  # null counts as empty; white space is folded
    # A count that no tokenizer gives shows that it was read and not made again.
    changed = tempfile.mkdtemp(prefix="counts-") + "/cache"
    held.selectExpr("digest", "n_tokens + 1000 as n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(changed)
    again = count_tokens(documents(spark, ODD[:6]), path, changed).collect()
    assert Counter((r[0], r[1], r[2] - 1000) for r in again) == Counter(map(tuple, first))
    more = count_tokens(documents(spark, ODD), path, changed)
    assert more.filter("n_tokens >= 1000 and doc_id < 5").count() == 4
    assert spark.read.parquet(changed).groupBy("digest").count().filter("count > 1").isEmpty()
    # Another tokenizer does not see these counts.
    other = count_tokens(documents(spark, ODD[:6]), tokenizer_file("byte_bpe_50k.json"), changed)
    assert other.filter("n_tokens >= 1000").isEmpty()


def test_texts_are_encoded_as_by_the_libraries(monkeypatch):
    """With so little memory that words are forgotten and met again."""
    monkeypatch.setattr(word_ids, "REMEMBERED_BYTES", 2000)
    rng = random.Random(4)
    parts = ["a", "B", "é", "É", "İ", "ß", ".", ",", "'s", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\u0301", "12", "x.", "y,.",
             "<|endoftext|>", "<|EndOfText|>", "<|", "日", "😀", "Σ", "\x00", "\x85", "-", "K", "▁", " the", " of", "②"]
    texts = [t or "" for _, t in ODD] + ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000)]
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        words, pieces = WordTokenizer(a.read()), PieceEncoder(b.read())
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a:
        pair = alignment.TokenPair(a.read(), pieces.processor.serialized_model_proto())
    library = [
        (words.encode, lambda t: words.tokenizer.encode(t, add_special_tokens=False).ids),
        (pieces.encode_texts, pieces.processor.encode),
        (pair.words_a.encode, lambda t: pair.a.encode(" " + t, add_special_tokens=False).ids),
        (pair.words_b.encode, pair.b.encode),
    ]
    for encode, whole in library:
        for i in range(0, len(texts), 500):
            ids, bounds = encode(pa.array(texts[i : i + 500]))
            for n, text in enumerate(texts[i : i + 500]):
                assert ids[bounds[n] : bounds[n + 1]].tolist() == whole(text), repr(text)


def plain_groups(pair, text):
    """The groups of one text, by the ends that both rows of tokens share."""
    whole = (" " + (text or "")).encode()
    a = pair.a.encode(whole.decode(), add_special_tokens=False).ids
    b = pair.b.encode(text or "")
    names = [[held[i] for i in ids] for held, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
    if not text or any(b"".join(parts) != whole for parts in names):
        return []
    ends = [list(accumulate(map(len, parts))) for parts in names]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, ids in enumerate((a, b)):
        for i, end in zip(ids, ends[side], strict=True):
            groups[bisect_left(cuts, end)][side].append(i)
    return groups


def test_alignment_matches_shared_ends(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LANE_BYTES", 5)
    rng = random.Random(3)
    rows = ODD + [(20 + i, "".join(rng.choice("abthe éß日😀 \n.,12") for _ in range(rng.randrange(80)))) for i in range(300)]
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found, links = alignment.align_tokens(documents(spark, rows).repartition(3), *paths)
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        pair = alignment.TokenPair(a.read(), b.read())
    groups = [plain_groups(pair, text) for _, text in rows]
    held = [Counter((x, y) for a, b in found_groups for x in a for y in b) for found_groups in groups]
    counts = Counter(pair_ids for links_of in held for pair_ids in links_of)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = Counter()
    for (i, _), some, links_of in zip(rows, groups, held, strict=True):
        readable = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        best = sum(n for ids, n in links_of.items() if counts[ids] == most[ids[0]])
        total = sum(n * counts[ids] for ids, n in links_of.items())
        sizes = sum(len(a) for a, _ in some), sum(len(b) for _, b in some)
        want[i, *sizes, len(some), links_of.total(), best, total, readable] += 1
    assert Counter(map(tuple, found.collect())) == want
    assert {(r.a, r.b): (r.n_documents, r.best) for r in links.collect()} == {
        (a, b): (n, n == most[a]) for (a, b), n in counts.items()
    }


def test_alignment_of_nothing(spark):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    for rows in ([], [(1, None), (2, "")]):
        found, links = alignment.align_tokens(documents(spark, rows), *paths)
        assert [tuple(r) for r in found.orderBy("id").collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]
        assert links.isEmpty()


def plain_trie(conversations):
    """Every node by listing all prefixes of all conversations."""
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    leaves, saved, out = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_matches_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(shard)
    # Few different turns, so that most conversations share a start; one start holds a third of them.
    conversations = {}
    for i in range(120):
        turns = [(rng.choice("ua"), rng.choice(["", "hi", "né"])) for _ in range(rng.randrange(7))]
        conversations[1000 - 7 * i] = [("u", "hi"), ("a", "ok")] + turns if i % 3 == 0 else turns
    conversations[5000] = [("u", f"turn {i}") for i in range(90)]
    conversations[5001] = conversations[5000][:70]
    rows = [(i, n, r or None, t or None, "x") for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "u", "no id", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    assert Counter(map(tuple, conversation_trie_report(turns.repartition(5), ids).collect())) == plain_trie(conversations)


def test_turns_are_ordered_with_null_first_and_repeats_kept(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "a", "b"), (1, None, "u", "start"), (1, 2, "a", "b")], schema)
    assert Counter(map(tuple, conversation_trie_report(turns).collect())) == plain_trie({1: [("u", "start"), ("a", "b"), ("a", "b")]})
    assert conversation_trie_report(turns.limit(0)).isEmpty()
