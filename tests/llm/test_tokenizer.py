"""Test SentencePiece encoding against the `sentencepiece` package, brute force and round trips."""

import cProfile
import pstats
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flowguard.llm.tokenizer import PieceTokenizer, _Encoder, default_model_path
from flowguard.llm.viterbi import (
    INSIDE,
    MIN_VECTORIZED_BATCH,
    AhoCorasickAutomaton,
    Segmenter,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_on_texts, random_prose, make_rng

TOKEN_SCORES_STRATEGY = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-9, -1), max_size=25
)
LETTER_SCORES = dict.fromkeys("abc", -5)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


def make_edge_case_texts():
    rng = make_rng()
    alphabet = "aeinrst  \n\t.,-=*0123éßñ日本語한글😀\u0301\x00\u200b"
    return [
        *EDGE_CASE_TEXTS,
        "The quick brown fox can't jump over 1,234 internationalisations.",
        "<s> and </s> and <unk> and <0x41> are plain text",
        "def f(x):\n" + "".join(" " * n + "return x\r\n" for n in range(40)),
        "=" * 333,
        *(random_prose(rng, 200) for _ in range(20)),
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
    ]


def enumerate_segmentations(text, pieces):
    """Yield every segmentation of `text` into the given pieces."""
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(text[len(piece) :], pieces)
        )


def apply_bpe_merges(text, scores):
    tokens = list(text)
    while merge_positions := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
    ]:
        best_pos = max(merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]
    return tokens


def make_unigram_model():
    """Return a serialized synthetic unigram model without byte fallback."""
    rng = make_rng()
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    model.pieces.add(piece="<s>", type="CONTROL")
    stems = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abc", repeat=n)
    ]
    for piece in ["▁", "xy", *stems, *("▁" + stem for stem in stems[:12]), "\n"]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 9))
    model.normalizer_spec.name = "identity"
    return model.SerializeToString()


def test_output_links_find_all_suffix_matches():
    automaton = AhoCorasickAutomaton(["he", "she", "e", "ushers"])
    state = 0
    for char in "ushe":
        state = automaton.step(state, char)
    matches = []
    while state := automaton.output[state]:
        matches.append(automaton.piece[state])
    assert matches == ["she", "he", "e"]


@settings(deadline=None, database=None)
@given(TOKEN_SCORES_STRATEGY, st.text("abc", max_size=10))
def test_unigram_segmentation_maximizes_score(scores, text):
    scores |= LETTER_SCORES
    pieces = Segmenter(scores, by_merges=False).segment(text)
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == max(
        sum(map(scores.get, seg)) for seg in enumerate_segmentations(text, scores)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(TOKEN_SCORES_STRATEGY, st.text("abcd", max_size=25))
def test_bpe_segmentation_matches_greedy_merges(scores, text):
    assert Segmenter(scores, by_merges=True).segment(text) == apply_bpe_merges(
        text, scores
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    TOKEN_SCORES_STRATEGY,
    st.booleans(),
    st.lists(st.text("abcd", max_size=40), max_size=5),
)
def test_batch_segmentation_matches_per_text_segmentation(scores, by_merges, texts):
    rng = make_rng()
    segmenter = Segmenter(scores, by_merges)
    texts += [
        "".join(rng.choices("aaabbcd", k=n % 16))
        for n in range(4 * MIN_VECTORIZED_BATCH)
    ]
    piece_ends = zip("".join(texts), segmenter.segment_all(texts), strict=True)
    actual = [
        segmenter.pieces[piece_id] or char
        for char, piece_id in piece_ends
        if piece_id != INSIDE
    ]
    assert actual == [piece for text in texts for piece in segmenter.segment(text)]


def test_uncached_words_take_less_than_one_python_call_per_character():
    rng = make_rng()
    model = default_model_path().read_bytes()
    words = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(40_000)]
    text = " ".join(words[1000:])
    encoder = _Encoder(model)
    encoder.encode(pa.array(words[:1000]))
    with cProfile.Profile() as profile:
        ids = encoder.encode(pa.array([text]))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode([text])
    assert pstats.Stats(profile).total_calls < len(text)


@pytest.mark.parametrize("remembered", [10, 100_000])
def test_token_ids_are_independent_of_cache_state(monkeypatch, remembered):
    monkeypatch.setattr("flowguard.llm.tokenizer.REMEMBERED_RUNS", remembered)
    model = default_model_path().read_bytes()
    texts = list(filter(None, make_edge_case_texts()))
    encoder = _Encoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for batch in (
        texts[::2],
        [""],
        texts,
        texts,
        ["\x7f\x80\u07ff\u0800\uffff\U00010000"],
    ):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference.encode(batch)


def test_token_ids_match_sentencepiece_and_round_trip(spark, tokenizer):
    texts = make_edge_case_texts()
    reference = SentencePieceProcessor(model_file=str(default_model_path()))
    ids = tokenizer.encode("text")
    rows = evaluate_on_texts(
        spark, texts, F.struct(ids.alias("ids"), tokenizer.decode(ids).alias("text"))
    )
    expected = [None if text is None else reference.encode(text) for text in texts]
    assert [row["ids"] for row in rows] == expected
    assert [row["text"] for row in rows] == texts
    counts = evaluate_on_texts(spark, texts[:6], tokenizer.count("text"))
    assert counts == [None, *map(len, expected[1:6])]


def test_unigram_encoding_matches_sentencepiece(spark):
    rng, model = make_rng(), make_unigram_model()
    texts = [
        "",
        "??",
        "x",
        *("".join(rng.choices("aabbcc xy?", k=30)) for _ in range(200)),
    ]
    reference = SentencePieceProcessor(model_proto=model)
    actual = evaluate_on_texts(spark, texts, PieceTokenizer(model).encode("text"))
    # Ignore order: permutations of the same pieces, such as "a" and "aa", have equal scores.
    assert list(map(sorted, actual)) == list(map(sorted, reference.encode(texts)))


def test_user_defined_pieces_are_not_split_and_match_sentencepiece(spark):
    # These turn markers are synthetic.
    symbols = ["<turn>", "<turn>>", "[a|b]", "\n\n\n"]
    rng = make_rng()
    fragments = [*symbols, "<turn", "a", "bc", "cab", " ", "\n", ">"]
    texts = [*symbols, *("".join(rng.choices(fragments, k=20)) for _ in range(200))]
    for base_model, normalize in (
        (default_model_path().read_bytes(), list),
        (make_unigram_model(), sorted),
    ):
        model = sentencepiece_model_pb2.ModelProto.FromString(base_model)
        for symbol in symbols:
            model.pieces.add(piece=symbol, type="USER_DEFINED")
        reference = SentencePieceProcessor(model_proto=model.SerializeToString())
        tokenizer = PieceTokenizer(model.SerializeToString())
        expected = reference.encode(texts)
        ids = tokenizer.encode("text")
        assert list(map(normalize, evaluate_on_texts(spark, texts, ids))) == list(
            map(normalize, expected)
        )
        assert evaluate_on_texts(spark, symbols, tokenizer.decode(ids)) == symbols


def test_unigram_model_skips_unused_pieces(spark):
    model = sentencepiece_model_pb2.ModelProto.FromString(make_unigram_model())
    model.pieces.add(piece="▁abca", type="UNUSED")
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    ids = PieceTokenizer(model.SerializeToString()).encode("text")
    assert evaluate_on_texts(spark, ["abca"], ids) == reference.encode(["abca"])


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    bos_id = 1
    eos_id = 2
    hello_id = 22557
    invalid_byte_id = 3 + 0xFF
    rows = [
        (None,),
        ([],),
        ([bos_id, hello_id, eos_id],),
        ([invalid_byte_id],),
        ([hello_id, None, -1, 10**6, 0],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "Hello",
        "�",
        "Hello" + " ⁇ " * 4,
    ]


def test_encode_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    # The text is deliberately corrupted.
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    assert evaluate_on_texts(
        spark, [""], tokenizer.decode(tokenizer.encode(invalid_utf8))
    ) == ["a�b"]
    assert evaluate_on_texts(spark, [], tokenizer.encode("text")) == []
