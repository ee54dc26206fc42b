"""Language identification by cross-parsing.

One suffix automaton per language holds every substring of that language's
training words. A text is parsed word by word into the longest pieces each
automaton knows; the language that needs the fewest pieces per word wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default bounds of the training sample, per language.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_WORDS = 6_000
UNKNOWN = "und"
CACHED_WORDS = 500_000


def suffix_automaton(words: list[str]) -> list[dict[str, int]]:
    """Transitions of the automaton of all substrings of ``words``; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    link, length = [-1], [0]

    def target(state: int, letter: str) -> int:
        """The state after ``letter``, split off if it also ends longer substrings."""
        found = moves[state][letter]
        if length[found] == length[state] + 1:
            return found
        copy = len(moves)
        moves.append(dict(moves[found]))
        length.append(length[state] + 1)
        link.append(link[found])
        link[found] = copy
        while state >= 0 and moves[state].get(letter) == found:
            moves[state][letter] = copy
            state = link[state]
        return copy

    for word in words:
        last = 0
        for letter in word:
            if letter in moves[last]:
                last = target(last, letter)
                continue
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while last >= 0 and letter not in moves[last]:
                moves[last][letter] = new
                last = link[last]
            if last >= 0:
                parent = target(last, letter)
                link[new] = parent
            last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Longest-match pieces needed to spell ``word``; an unknown letter is a piece."""
    count, state = 1, 0
    for letter in word:
        following = moves[state].get(letter)
        if following is None:
            count += state != 0
            following = moves[0].get(letter, 0)
            if not following:
                count += 1
        state = following
    return count


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> dict[str, list[dict[str, int]]]:
    """One automaton per language of ``docs(doc_id, text, lang)`` with non-null text and lang.

    The automata are learnt from a bounded sample of labelled rows: about
    ``documents`` rows of each language, and of their words the ``words`` most
    frequent ones. Languages get equally many words, so that none matches longer
    pieces only because more of it was read. Other columns are ignored.
    """
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null and doc_id is not null")
    # Documents are taken by a hash of their id; the share is set per language.
    share = known.groupBy("lang").agg((F.lit(float(documents)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = known.join(F.broadcast(share), "lang").filter(draw < F.col("share"))
    counts = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .filter("word != ''")
        .groupBy("lang", "word")
        .count()
    )
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= words)
    chosen: dict[str, list[str]] = {}
    for lang, word in top.select("lang", "word").orderBy("lang", "rank").collect():
        chosen.setdefault(lang, []).append(word)
    return {lang: suffix_automaton(own) for lang, own in chosen.items()}


def identify(docs: DataFrame, model: dict[str, list[dict[str, int]]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole of each text only.

    ``score`` is the share of pieces the winner saves against the second best
    language, 0 to 1. Null texts, texts without a letter and an empty model give
    ``und`` and 0; ties go to the first language in alphabetical order. All other
    columns are kept; columns of the two result names are replaced.
    """
    names = sorted(model)
    shared = docs.sparkSession.sparkContext.broadcast([model[name] for name in names])

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata, cache = shared.value, {}
        for batch in texts:
            found = []
            for text in batch:
                total = [0] * len(names)
                for word, count in Counter((text.as_py() or "").lower().split()).items():
                    pieces = cache.get(word)
                    if pieces is None:
                        if len(cache) >= CACHED_WORDS:
                            cache.clear()
                        own = letters(word)
                        pieces = cache[word] = tuple(phrases(own, moves) for moves in automata) if own else ()
                    for k, piece in enumerate(pieces):
                        total[k] += piece * count
                if not any(total):
                    found.append((UNKNOWN, 0.0))
                    continue
                least, second = (sorted(total) + [0])[:2] if len(total) > 1 else (total[0], 0)
                found.append((names[total.index(least)], 1 - least / second if second else 1.0))
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang_pred", "score"],
            )

    # Marked so that a filter on the result does not parse every text twice.
    judge = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    marked = docs.withColumn("__language", judge("text"))
    return marked.withColumns({"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}).drop("__language")
