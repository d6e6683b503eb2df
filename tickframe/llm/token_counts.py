"""Token counts under a unigram vocabulary, with a trie shared by all words of a task.

The best segmentation of a word is found left to right: the score of each prefix follows from
the scores of shorter prefixes and the pieces that end there. Words with a common beginning
share those scores, so distinct words are inserted in a trie whose nodes keep the best score and
token count of their prefix, computed once; looking a known word up is a dictionary access.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import read_documents

WORD_START = "▁"
UNKNOWN_COST = 10.0     # how much less likely than the rarest piece an unknown character is
MAX_NODES = 800_000     # a fuller trie is started anew, which changes no result


def piece_scores(stored: dict[str, float]) -> dict[str, float]:
    """Log-probabilities of the pieces of a model, given in the order of their ids.

    A unigram model stores them as its scores. A merge model stores ranks, which are whole numbers; these
    become probabilities by Zipf's law, in which the chance of a piece falls as one over its rank.
    """
    if not all(float(score).is_integer() for score in stored.values()):
        return stored
    total = math.log(sum(1 / rank for rank in range(1, len(stored) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(stored, 1)}


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log-probabilities (see ``piece_scores``)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return piece_scores({model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
                         if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))})


class WordTrie(dict):
    """Word (UTF-8) to token count. Missing words are inserted in the trie and solved."""

    def __init__(self, pieces: dict[str, float]):
        # Ends of pieces that are no pieces themselves are impossible choices, but longer
        # pieces may follow; where not even an end is known, the search for pieces stops.
        self.pieces = {piece[k:]: -math.inf for piece in pieces for k in range(1, len(piece))} | pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_COST
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.nodes: dict[int, int] = {}     # parent and character, as one number -> node
        self.scores, self.tokens = [0.0], [0]          # of the best segmentation up to each node

    def __missing__(self, word: bytes) -> int:
        text = WORD_START + word.decode("utf-8", "surrogatepass")
        nodes, scores, tokens, pieces = self.nodes, self.scores, self.tokens, self.pieces
        path, node = [0], 0
        for end, letter in enumerate(text, 1):
            branch = node << 21 | ord(letter)
            child = nodes.get(branch)
            if child is None:
                # The best way to end a segmentation here; of equal ones, that with fewer tokens.
                child = nodes[branch] = len(scores)
                best, count = scores[node] + self.unknown, tokens[node] + 1
                for start in range(end - 1, -1, -1):
                    value = pieces.get(text[start:end])
                    if value is None:
                        break
                    before = path[start]
                    value += scores[before]
                    if value > best or value == best and tokens[before] + 1 < count:
                        best, count = value, tokens[before] + 1
                scores.append(best)
                tokens.append(count)
            path.append(child)
            node = child
        count = self[word] = tokens[node]
        return count


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text; 0 for a null text.

    ``vocabulary`` is the path of a SentencePiece model, read where the job is started. Words
    are runs between white space and segmented one by one; a character that no piece covers
    is a token of its own. Other columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = WordTrie(pieces.value)
        for batch in batches:
            rows = []
            for text in batch:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                rows.append((len(words), sum(map(trie.__getitem__, words))))
                if len(trie.scores) > MAX_NODES:
                    trie.clear()
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    counted = F.pandas_udf(count, "n_words long, n_tokens long")
    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    if vocabulary is None:
        folder = os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model")
        vocabulary = os.path.join(folder, "piece_bpe_32k.model")
    return token_counts(read_documents(spark, tables_dir), vocabulary)
