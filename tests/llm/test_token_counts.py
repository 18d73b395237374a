import random

from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wattbook.llm import queries
from wattbook.llm.token_counts import (
    BYTE_PENALTY,
    UnigramModel,
    count_tokens,
    load_sentencepiece_pieces,
)
from wattbook.llm.tokens import tokenizer_path


def reference_token_counts(texts, pieces: dict[str, float]) -> list[int]:
    """Count tokens by running Viterbi over each full text, without pre-tokenization or a trie."""
    scores = {bytes([byte]): min(pieces.values()) - BYTE_PENALTY for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    costs = {piece: round(-score * 65536) for piece, score in scores.items()}
    max_piece_length = max(map(len, costs))
    counts = []
    for text in texts:
        data, best = f" {text}".encode() if text else b"", [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(0, end - max_piece_length), end)
                if data[start:end] in costs
            )
            best.append(
                min(
                    (best[start][0] + costs[data[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        counts.append(best[-1][1])
    return counts


def collect_token_counts(spark, texts, pieces) -> list[int]:
    df = documents(spark, texts, clashing=True).selectExpr("*", "'mine' AS n_tokens")
    counts_df = count_tokens(df, UnigramModel.from_pieces(pieces))
    assert counts_df.columns == df.columns
    return [
        row.n_tokens for row in counts_df.orderBy("doc_id").select("n_tokens").collect()
    ]


def test_counts_match_reference_viterbi(spark, tiny):
    texts = [row.text for row in queries.read_table(spark, tiny, "documents").head(30)]
    texts += [*EDGE_CASE_TEXTS, " " * 40 + "a;\r"]
    pieces = load_sentencepiece_pieces(tokenizer_path(queries.COUNTING_VOCABULARY))
    assert collect_token_counts(spark, texts, pieces) == reference_token_counts(
        texts, pieces
    )


def test_prefers_most_likely_segmentation_over_greedy_and_breaks_ties_by_fewest_tokens(
    spark,
):
    pieces = {
        " ": -1.0,
        "a": -1.0,
        "b": -1.0,
        "c": -1.0,
        "ab": -2.0,
        "abc": -9.0,
        "ca": -1.5,
        "b a": -0.5,
    }
    assert collect_token_counts(spark, ["ab", "abc", "é", "ab", "b a"], pieces) == [
        2,
        3,
        3,
        2,
        2,
    ]
    rng = random.Random(1)
    texts = [
        *("".join(rng.choices("abc d", k=rng.randrange(30))) for _ in range(300)),
        generate_text(rng, 30_000),
    ]
    assert collect_token_counts(spark, texts, pieces) == reference_token_counts(
        texts, pieces
    )


def test_document_token_counts_approximate_sentencepiece(spark, tiny):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    expected = {
        row.doc_id: len(tokenizer.encode(row.text))
        for row in queries.read_table(spark, tiny, "documents").collect()
    }
    actual = {
        row.doc_id: row.n_tokens
        for row in queries.document_token_counts(spark, tiny).collect()
    }
    assert actual.keys() == expected.keys()
    assert 0.97 < sum(actual.values()) / sum(expected.values()) < 1.03


def test_handles_empty_input(spark):
    assert collect_token_counts(spark, [], {"a": -1.0}) == []
