"""Exact token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character of a word.  Dynamic programming keeps, per character, only the best
score and the number of pieces on the best path.  At equal scores the piece
that starts first wins, and a character without a piece of its own becomes one
token per byte, as the tokenizer does.  Pieces never cross white space, so the
counts of words add up and are remembered.
"""

from __future__ import annotations

import os

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from escrutinio.llm.rows import map_rows
from escrutinio.llm.words import space_words

UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000
WORD_START = "▁"


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the tokens of texts under a unigram vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word; a start marker inside it begins another word."""
        return sum(self.segment(WORD_START + part) for part in word.removeprefix(WORD_START).split(WORD_START))

    def segment(self, marked: str) -> int:
        """Tokens of a word with its start marker."""
        scores, counts = [0.0], [0]
        ending: list[list[tuple[int, float]]] = [[] for _ in marked]
        for end, piece in self.matches.iter(marked):
            ending[end].append(piece)
        for end, pieces in enumerate(ending):
            best, count, alone = None, 0, False
            for length, score in pieces:  # longest first
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
                alone = alone or length == 1
            if not alone and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(marked[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __call__(self, text: str) -> int:
        words = space_words(text)
        known = self.known
        for word in {word for word in words if word not in known}:
            known[word] = self.word(word)
        total = sum(map(known.__getitem__, words))
        if len(known) > CACHED_WORDS:
            self.known = {}
        return total


def count_tokens(
    documents: DataFrame, model: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every whole text; a null or empty text has none.

    ``model`` is the path of a sentencepiece model file whose pieces and scores
    serve as the vocabulary; by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.  Nothing is shuffled.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def start():
        count = PieceCounter(read_vocabulary(path))
        return lambda doc_id, text: (doc_id, count(text or ""))

    return map_rows(documents.select(id_column, text_column), {id_column: "bigint", "n_tokens": "bigint"}, start)
