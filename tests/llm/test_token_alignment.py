"""Two vocabularies over the same texts against a brute-force comparison, on made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from commission_engine.llm import token_alignment as alignment

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plain_bytes(token):
    letters = alignment._byte_letters()
    return bytes(letters[c] for c in token)


def plain_alignment(texts):
    """Rows without ids for all texts, by comparing every token with every other."""
    a_model, b_model = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a_model.encode_special_tokens = True
    rows, held = [], defaultdict(set)
    for number, text in enumerate(texts):
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "")
        spelled = [[_plain_bytes(t) for t in a.tokens],
                   [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
                    for p in map(b_model.id_to_piece, b)]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            rows.append(((0, 0, 0), [], ""))
            continue
        spans = []
        for ids, tokens in zip((a.ids, b), spelled):
            at = 0
            spans.append([(i, at, at := at + len(t)) for i, t in zip(ids, tokens)])
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [["", ""] for _ in cuts]
        links, begin = [], 0
        for k, cut in enumerate(cuts):
            inside = [[s for s in side if begin < s[2] <= cut] for side in spans]
            groups[k] = "|".join(",".join(str(s[0]) for s in side) for side in inside)
            links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
            begin = cut
        for pair in links:
            held[pair].add(number)
        rows.append(((len(a.ids), len(b), len(cuts)), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = {pair: len(docs) for pair, docs in held.items()}
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(*sizes, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), digest)
            for sizes, links, digest in rows]


def _texts():
    rng = random.Random(8)
    words = ["Über", "straße", "tokenizer", "unbelievable", "中文字符", "12345", "naïve", "don't", "x", "🙂🙂", "a_b", "https://a.b/c?d=e"]
    texts = [rng.choice([" ", "  ", "\n", " "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [" ".join(rng.choices(words, k=900)), "中文" * 900, "word " * 500 + "end", "nospace" * 300]
    return texts + [texts[0], None, "", " ", "  two", "<|endoftext|> <s>", "a▁b", "  x  y", "ﬁ ① ｆｕｌｌ"]


@pytest.mark.parametrize("range_chars", [37, 300, alignment.RANGE_CHARS])  # many ranges, few, one
def test_equals_brute_force(spark, range_chars):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, block int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, A_PATH, B_PATH, range_chars).collect()}
    want = dict(enumerate(plain_alignment(texts)))
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {} and len(got) == len(want)


def test_fragments_combine_in_any_order():
    a, b = alignment.ByteVocabulary(A_PATH), alignment.PieceVocabulary(B_PATH)
    tokens = alignment._encode(["An unbelievable tokenizer, naïve 中文字符 12345"], a, b)[0]
    end = int(tokens.a_ends[-1])
    rng = random.Random(2)
    for _ in range(30):
        edges = [0, *sorted(rng.sample(range(1, end), 6)), end]
        parts = [alignment.Fragment.of(tokens.between(low, high)) for low, high in zip(edges, edges[1:])]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        whole = alignment.close(parts[0].head) + parts[0].groups
        assert whole.spelled == alignment.close(tokens).spelled and (whole.sizes == alignment.close(tokens).sizes).all()


def test_slow_and_fast_encoder_agree():
    vocabulary = alignment.ByteVocabulary(A_PATH)
    texts = [t for t in _texts() if t]
    fast, vocabulary.fast = vocabulary.encode(texts), None
    assert fast == vocabulary.encode(texts)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, "c " * 300), (1, "c " * 300)], "doc_id long, text string")
    got = alignment.align_tokenizers(docs, A_PATH, B_PATH, 100).collect()
    assert len(got) == 5 and len(set(map(tuple, got))) == 3
    assert alignment.align_tokenizers(docs.limit(0), A_PATH, B_PATH).count() == 0
