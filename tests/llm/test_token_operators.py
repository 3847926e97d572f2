"""Packed ids, token links and resampling against plain versions that treat every text whole."""

import collections
import hashlib
import math
import os
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitframe.llm import alignment, resampling, token_files

SCHEMA = "doc_id long, text string, id string, rank int, links string, path string"
#: Made up for the test: white space of all kinds, marks, contractions, special tokens as text, repeats, long words.
TEXTS = [None, "", " ", "\n", "a", " lead", "trail ", "two  spaces   three", "line\n\n  next\t\ttab \n x \n", "it's THE dog's, isn't it?",
         "no break   em line\x85next", "\x1c!\x1d! \x1f", "<|endoftext|> and <|startoftext|>x</s><unk>", "été Été ñandú ΣΑΣ",
         "漢字かな交じり文 と 空白", "🙂🙃 👩‍👩‍👧", "U+2581 ▁ itself", "0 12 345 6789 3.14", "x" * 3000, "ab! " * 2000, "́ ́", "a\x00b",
         *["the quick brown fox number %d jumps over the lazy dog again and again and again until it is %s" % (i, "tired " * i)
           for i in range(30)]]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in enumerate(TEXTS)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packed_ids_come_back(docs, empty):
    path = path_of("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, end_id=1)
    found = {r.id: r for r in token_files.read_token_files(files).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert len(found) == len(TEXTS)
    assert token_files.read_token_files(token_files.write_token_files(empty, path, end_id=1)).count() == 0


def test_packed_ids_of_repeated_and_missing_document_ids(spark):
    rows = spark.createDataFrame([(None, "b"), (3, "a"), (None, "b"), (3, "a b"), (1, None)], "doc_id long, text string")
    found = token_files.read_token_files(token_files.write_token_files(rows, path_of("word_bpe_49k.json"), end_id=1))
    assert [(r.id, r.start) for r in found.orderBy("start").collect()][:3] == [(None, 0), (None, 2), (1, 4)]
    assert sorted(r.n_tokens for r in found.where("id = 3").collect()) == [2, 3]


@pytest.mark.parametrize("limit", [1, 50, 2_000_000])
def test_remembered_words_give_the_ids_of_whole_texts(limit):
    tokenizer, texts = Tokenizer.from_file(path_of("word_bpe_49k.json")), [text or "" for text in TEXTS]
    words = token_files.WordIds(tokenizer, 1, limit)
    for at in [*range(0, len(texts), 7), 0]:
        lengths, ids = words.encode(texts[at:at + 7])
        whole = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts[at:at + 7]]
        assert lengths.tolist() == [*map(len, whole)] and ids.tolist() == sum(whole, [])


def test_a_worker_asks_for_each_of_many_words_once():
    """Made-up words, more than a million of them; the tokenizer is a stand-in that gives one id a word."""
    asked = []

    class OneIdAWord:
        def encode(self, text, add_special_tokens):
            starts = [at for at, sign in enumerate(text) if sign == " "]
            asked.append(len(starts))
            return SimpleNamespace(ids=[7] * len(starts), offsets=[(at, at + 1) for at in starts])

    words = token_files.WordIds(OneIdAWord(), 1)
    for _ in range(2):
        for at in range(0, 1_200_000, 100_000):
            assert words.encode(["".join(f" {i}" for i in range(at, at + 100_000))])[0].tolist() == [100_001]
    assert sum(asked) == 1_200_000


@pytest.mark.parametrize("vocabulary", [2, 3, 256, 49408, 1 << 20, 1 << 32])
def test_any_range_of_a_packed_file(tmp_path, vocabulary):
    import pyarrow as pa
    ids = np.random.default_rng(1).integers(0, vocabulary, 150_000, np.uint32)
    writer = token_files.TokenFileWriter(str(tmp_path / "x" / "ids.bin"), vocabulary)
    writer.add(pa.array([1, 2]), np.array([100_000, 0]), ids[:100_000])
    writer.add(pa.array([None], pa.int64()), np.array([50_000]), ids[100_000:])
    writer.close()
    file = token_files.TokenFile(str(tmp_path / "x" / "ids.bin"))
    assert file.bits == (vocabulary - 1).bit_length() and file.documents.column("n_tokens").to_pylist() == [100_000, 0, 50_000]
    for start, stop in [(0, 150_000), (0, 1), (65_535, 65_537), (65_536, 131_072), (149_999, 150_000), (7, 7)]:
        assert (file.read(start, stop) == ids[start:stop]).all()


def plain_alignment(texts):
    """Ids of whole texts, groups by walking over both lists, and counts over all documents."""
    a = Tokenizer.from_file(path_of("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=path_of("piece_bpe_32k.model"))
    signs = alignment.byte_of_sign()
    documents, groups_of = collections.Counter(), []
    for text in texts:
        a_ids, b_ids, data = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or ""), b" " + (text or "").encode()
        a_parts = [bytes(signs[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        groups = []
        if text and b"".join(a_parts) == data == b"".join(b_parts):
            i = j = a_end = b_end = 0
            while i < len(a_ids):
                group = [a_ids[i]], [b_ids[j]]
                a_end, b_end = a_end + len(a_parts[i]), b_end + len(b_parts[j])
                while a_end != b_end:
                    if a_end < b_end:
                        i += 1
                        a_end += len(a_parts[i])
                        group[0].append(a_ids[i])
                    else:
                        j += 1
                        b_end += len(b_parts[j])
                        group[1].append(b_ids[j])
                groups.append(group)
                i, j = i + 1, j + 1
        groups_of.append(groups)
        documents.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = collections.defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for groups in groups_of:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(documents[link] == best[link[0]] for link in links), sum(documents[link] for link in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("common_pairs", [200_000, 10])
def test_token_links(docs, empty, common_pairs):
    paths = path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths, common_pairs=common_pairs).collect()}
    assert len(found) == len(TEXTS)
    for i, expected in enumerate(plain_alignment(TEXTS)):
        assert found[i] == expected, TEXTS[i]
    assert found[TEXTS.index("U+2581 ▁ itself")][0] == 0
    assert alignment.align_tokenizers(empty, *paths).count() == 0


def test_token_links_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same")], "doc_id long, text string")
    found = alignment.align_tokenizers(rows, path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")).collect()
    assert sorted(r.count_sum for r in found) == [3, 5, 5]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, docs, empty, longest):
    wanted = ["The lazy DOG 7", None, "again and again"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, target, 50, longest, 100, 20).collect()}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 100
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    hashed = [features(t) for t in TEXTS]
    s = collections.Counter(b for _, f in hashed for b in f)
    t = collections.Counter(b for text in wanted for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    scores = {}
    for i, (n_words, f) in enumerate(hashed):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i in scores if scores[i][0] >= 20), key=lambda i: (-scores[i][3], i))
    ranks = {i: rank for rank, i in enumerate(order[:len(order) // 2], 1)}
    assert found == {i: (*scores[i][1:], ranks.get(i)) for i in scores} and len(ranks) > 10
    assert resampling.resample(empty, target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(TEXTS)
