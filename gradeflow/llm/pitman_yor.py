"""Score texts with a hierarchical Pitman-Yor language model of the corpus.

Three levels share strength. A restaurant per context (the word before) holds
the words seen after it; every table there sends one customer to the common
parent restaurant of all words; its tables in turn draw from a spelling model,
which gives every possible word some probability. The parent's seating is
sampled by Gibbs sweeps and averaged over them; a context's tables then count as
expected under the averaged parent.

Nearly every token brings a new pair of words, so pairs never travel as rows.
Texts are kept as blocks of numbered words. A block asks each share of the
vocabulary about the pairs whose first word lies there, as packed arrays, and
gets back only values in the same order.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.text import fingerprints, mix, portions, words
from gradeflow.session import new_shared_path

DISCOUNT = 0.7
STRENGTH = 10.0
SWEEPS = 6
BURN_IN = 2
# Tokens of the texts that are numbered together, and of a share of the vocabulary.
BLOCK_TOKENS = 3_000_000
SHARE_TOKENS = 2_500_000
# A word that is more than one in FREQUENT tokens keeps what follows it under several names,
# so that no share holds all of it.
FREQUENT = 500
PIECES = 16
END = np.uint64(0x9D39247E33776D41)
# The context of the first word.
START = np.uint64(0x2C1B3C6D297A2D39)
END_SHARE = 0.01
# Customers seated one by one before the rest is seated in growing parties.
SINGLE_STEPS = 16

RESULT = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, open_score double"
BLOCKS = "block long, tokens long, frequent array<long>, data binary"
CELLS = "share long, block long, data binary"
# ``block`` is set in answers to a block, ``source`` in repeated pairs sent to the share of their second word.
MERGED = "share long, block long, source long, data binary, n long, v long, spelled double"
SEATING = "share long, source long, data binary, sent double, top double"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; bytes of equal weight lie side by side."""
    planes = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes()) for a in arrays]
    data = pickle.dumps(planes)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(value: pa.Scalar) -> list[np.ndarray]:
    data = value.as_buffer()
    planes = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"))
    return [np.frombuffer(x, np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy().view(t).ravel() for t, x in planes]


def steps(values: np.ndarray) -> np.ndarray:
    """Differences of ascending values, which pack well; ``np.cumsum`` undoes them."""
    return np.diff(values, prepend=values.dtype.type(0))


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def tokens_of(text: bytes | None, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and log10 spelling probability of every word and the end."""
    own = words(text)
    names = np.append(fingerprints(own), END)
    spelled = np.full(len(names), np.log10(END_SHARE), np.float32)
    if own:
        joined = np.frombuffer(b" " + b" ".join([*own, b""]), np.uint8)
        gaps = np.flatnonzero(joined == 32)
        so_far = np.concatenate([[0.0], np.cumsum(spelling[joined[:-1], joined[1:]])])
        spelled[:-1] = np.diff(so_far[gaps]) + np.log10(1 - END_SHARE)
    return names, spelled


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator | None = None) -> np.ndarray:
    """Tables that ``customers`` of one dish open when seated in turn; expected ones without ``rng``.

    ``pull`` is the weight of a new table: the restaurant's strength and
    discounted tables times the parent's probability of the dish.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = tables.copy()
    open_ = np.flatnonzero(customers > seated)
    while len(open_):
        now, have, weight = seated[open_], tables[open_], pull[open_]
        party = np.where(now < SINGLE_STEPS, 1, np.minimum(now // 4, customers[open_] - now))
        chance = np.clip(weight / (weight + now + party / 2 - 0.5 - DISCOUNT * have), 0, 1)
        tables[open_] += party * chance if rng is None else rng.binomial(party.astype(np.int64), chance)
        seated[open_] += party
        open_ = open_[customers[open_] > seated[open_]]
    return tables


def _spelling_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.zeros(1 << 16, np.int64)
        for text in batch.column(0):
            joined = np.frombuffer(b" " + b" ".join([*words(text.as_py()), b""]), np.uint8).astype(np.int64)
            total += np.bincount(joined[:-1] * 256 + joined[1:], minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["pair", "n"])


def spelling_model(training: DataFrame) -> np.ndarray:
    """log10 probability of each byte after each byte, over all training words."""
    table = np.full((256, 256), 0.01)
    pairs = training.select("text").mapInArrow(_spelling_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    for pair, n in pairs.collect():  # 65,536 pairs at most
        table[pair >> 8, pair & 255] += n
    return np.log10(table / table.sum(axis=1, keepdims=True))


def _blocks(spelling):
    """Texts as blocks of numbered words, frequent words first; the last number is the start."""

    def block(parts: list[tuple], number: int) -> pa.RecordBatch:
        ids, missing, training, lengths, names, spelled = (np.concatenate(x) for x in zip(*parts))
        distinct, first, tokens, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        vocabulary, spelled = np.append(distinct[order], START), np.append(spelled[first[order]], np.float32(0))
        data = pack(ids, missing, training, lengths, vocabulary, spelled, rank[tokens])
        frequent = distinct[count * FREQUENT > len(names)].view(np.int64)
        return _rows([(number, len(names), frequent, data)], BLOCKS).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, size = [], 0
        for batch in portions(batches, 2):
            texts = [tokens_of(text.as_py(), spelling.value) for text in batch.column(2)]
            names, spelled = (np.concatenate(x) for x in zip(*texts))
            ids, training = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            lengths = np.array([len(x) for x, _ in texts], np.int32)
            parts.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), training, lengths, names, spelled))
            size += len(names)
            if size >= BLOCK_TOKENS:
                yield block(parts, number)
                parts, size, number = [], 0, number + 1
        if parts:
            yield block(parts, number)

    return run


def _pair_keys(vocabulary: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, shares: int, frequent: np.ndarray):
    """Names of the contexts, the word of each, their order by share, and a key per token that sorts pairs by context in that order."""
    size = len(vocabulary)
    split = np.flatnonzero(np.isin(vocabulary, frequent))
    pieces = mix(vocabulary[split][:, None] + np.arange(1, PIECES + 1, dtype=np.uint64))
    names, word = np.append(vocabulary, pieces), np.append(np.arange(size), np.repeat(split, PIECES))
    order = np.lexsort((names, names % np.uint64(shares)))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    before = np.append(0, tokens[:-1])
    before[np.cumsum(lengths) - lengths] = size - 1
    if len(split):
        first = np.full(size, -1)
        first[split] = size + PIECES * np.arange(len(split))
        spread = np.flatnonzero(first[before] >= 0)
        before[spread] = first[before[spread]] + (vocabulary[tokens[spread]] % np.uint64(PIECES)).astype(np.int64)
    return names, word, order, place[before] * size + tokens


def _cells(shares: int, frequent: np.ndarray):
    """What each block asks each share: its words there, and the distinct pairs that start with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                _, _, training, lengths, vocabulary, spelled, tokens = unpack(data)
                learnt = np.repeat(training, lengths)
                names, _, order, keys = _pair_keys(vocabulary, tokens, lengths, shares, frequent)
                n = np.bincount(tokens[learnt], minlength=len(names)).astype(np.int32)
                n[len(vocabulary) - 1] = training.sum()
                spelled = np.append(spelled, np.zeros(len(names) - len(vocabulary), np.float32))
                keys = np.sort(keys * 2 + learnt)
                first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
                pair_n = np.add.reduceat(keys & 1, first).astype(np.int32)
                before, word = np.divmod(keys[first] >> 1, len(vocabulary))
                followers = np.bincount(before, minlength=len(order)).astype(np.int32)
                edges = np.searchsorted(names[order] % np.uint64(shares), np.arange(shares + 1, dtype=np.uint64))
                cuts = np.searchsorted(before, edges)
                for share in np.flatnonzero(np.diff(edges)).tolist():
                    here, pairs = slice(*edges[share : share + 2]), slice(*cuts[share : share + 2])
                    own = order[here]
                    seconds, second = np.unique(word[pairs], return_inverse=True)
                    cell = pack(
                        steps(names[own]), n[own], spelled[own], followers[here],
                        vocabulary[seconds], second.astype(np.int32), pair_n[pairs],
                    )
                    yield _rows([(share, number, cell)], CELLS).to_batches()[0]

    return run


def _all_followers(count: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """Followers of each context; a name that is not a word itself holds one piece of them."""
    return np.where(count > 0, followers, PIECES * followers)


def _merge(shares: int):
    """Counts of one share over all blocks."""

    def run(cells: pa.Table) -> pa.Table:
        share, blocks = cells.column("share")[0].as_py(), cells.column("block").to_pylist()
        asked, n, spelled, followers, seconds, second, pair_n = zip(*map(unpack, cells.column("data")))
        asked = [np.cumsum(x, dtype=np.uint64) for x in asked]
        own, after = np.unique(np.concatenate(asked)), np.unique(np.concatenate(seconds))
        places = [np.searchsorted(own, x).astype(np.int32) for x in asked]
        keys = [np.repeat(p.astype(np.int64), f) * len(after) + np.searchsorted(after, s)[k] for p, f, s, k in zip(places, followers, seconds, second)]
        pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate(pair_n), len(pairs)).astype(np.int32)
        rows, end = [], 0
        for block, place, key in zip(blocks, places, keys):
            rows.append((share, block, None, pack(steps(place), total[at[end : end + len(key)]]), None, None, None))
            end += len(key)
        before, word = np.divmod(pairs, max(len(after), 1))
        followers = np.bincount(before[total > 0], minlength=len(own)).astype(np.int32)
        count = np.bincount(np.concatenate(places), np.concatenate(n), len(own)).astype(np.int32)
        spelling = np.zeros(len(own), np.float32)
        spelling[np.concatenate(places)] = np.concatenate(spelled)
        known = (count > 0) & (own != START)
        sums = int(count[known].sum()), int(known.sum()), float((10.0 ** spelling[known].astype(np.float64)).sum())
        rows.append((share, None, None, pack(steps(own), count, spelling, followers), *sums))
        followers = _all_followers(count, followers)
        again = np.flatnonzero(total > 1)
        target = (after[word[again]] % np.uint64(shares)).astype(np.int64)
        again = again[np.argsort(target, kind="stable")]
        edges = np.searchsorted(np.sort(target), np.arange(shares + 1))
        for to in np.flatnonzero(np.diff(edges)).tolist():
            these = again[edges[to] : edges[to + 1]]
            seen = before[these].astype(np.int32)
            rows.append((to, None, share, pack(steps(seen), after[word[these]], total[these], followers[seen]), None, None, None))
        return _rows(rows, MERGED)

    return run


def _gibbs(distinct_words: int):
    """Average seating of the words of one share in the parent, and the tables they add to their contexts.

    Words are spread by hash, so a share's tables, scaled by its part of all
    words, estimate the tables of the whole parent restaurant. A word seen once
    in a context has one table there; only other pairs are seated.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending")])  # the row of the words has no source and comes last
        share, sources = table.column("share")[0].as_py(), table.column("source").to_pylist()[:-1]
        *pairs, (own, count, spelled, context_followers) = map(unpack, table.column("data"))
        own = np.cumsum(own, dtype=np.uint64)
        empty = [np.zeros(0, t) for t in (np.int32, np.uint64, np.int32, np.int32)]
        _, names, customers, followers = (np.concatenate(x) for x in zip(empty, *pairs))
        owner = np.searchsorted(own, names)
        n = np.where(own == START, 0, count)
        single = n - np.bincount(owner, customers, len(own))
        base = 10.0 ** spelled.astype(np.float64)
        scale = distinct_words / max((n > 0).sum(), 1)
        rng = np.random.default_rng(share)
        tables, top = np.ones(len(owner)), np.minimum(n, 1).astype(np.float64)
        mean_top, mean_sent, mean_parent = np.zeros((3, len(own)))
        for sweep in range(SWEEPS):
            sent = single + np.bincount(owner, tables, len(own))
            below = STRENGTH + DISCOUNT * top.sum() * scale
            parent = (sent - DISCOUNT * top + below * base) / (STRENGTH + sent.sum() * scale)
            tables = seat(customers, (STRENGTH + DISCOUNT * followers) * parent[owner], rng)
            sent = single + np.bincount(owner, tables, len(own))
            top = seat(sent, below * base, rng)
            if sweep >= BURN_IN:
                mean_parent += parent / (SWEEPS - BURN_IN)
                mean_top += top / (SWEEPS - BURN_IN)
                mean_sent += sent / (SWEEPS - BURN_IN)
        draw = np.where(np.bincount(owner, minlength=len(own)) > 0, mean_parent, 0).astype(np.float32)
        more = seat(customers, (STRENGTH + DISCOUNT * followers) * draw[owner]) - 1
        kept = (mean_sent - DISCOUNT * mean_top).astype(np.float32)
        rows = [(share, None, pack(count, context_followers, kept, draw), mean_sent.sum(), mean_top.sum())]
        end = 0
        for source, (seen, *_) in zip(sources, pairs):
            contexts, at = np.unique(np.cumsum(seen, dtype=np.int32), return_inverse=True)
            added = np.bincount(at, more[end : end + len(seen)]).astype(np.float32)
            rows.append((source, share, pack(steps(contexts), added), None, None))
            end += len(seen)
        return _rows(rows, SEATING)

    return run


def _answer(asked: pa.Table, seating: pa.Table) -> pa.Table:
    """Values of the words and pairs that each block asked one share for."""
    seating = seating.sort_by([("source", "ascending")])
    *added, (count, followers, kept, draw) = map(unpack, seating.column("data"))
    tables = followers.astype(np.float64)
    for contexts, more in added:
        tables[np.cumsum(contexts)] += more
    values, rows = (count, _all_followers(count, followers), tables.astype(np.float32), kept, draw), []
    for share, block, data in zip(*(asked.column(c) for c in ("share", "block", "data"))):
        place, pair_n = unpack(data)
        place = np.cumsum(place)
        rows.append((share.as_py(), block.as_py(), pack(*(x[place] for x in values), pair_n)))
    return _rows(rows, CELLS)


def _score(shares: int, frequent: np.ndarray, totals: dict):
    """Texts of one block against the answers of all shares."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, missing, training, lengths, vocabulary, spelled, tokens = unpack(texts.column("data")[0])
        names, whole, order, keys = _pair_keys(vocabulary, tokens, lengths, shares, frequent)
        *values, pair_n = (np.concatenate(x) for x in zip(*map(unpack, answers.sort_by("share").column("data"))))
        count, followers, tables, kept, draw = np.zeros((5, len(names)))
        for column, value in zip((count, followers, tables, kept, draw), values):
            column[order] = value
        pairs, at = np.unique(keys, return_inverse=True)
        before, word = np.divmod(pairs, len(vocabulary))
        before = order[before]
        own = pair_n - DISCOUNT * seat(pair_n, (STRENGTH + DISCOUNT * followers[before]) * draw[word])
        before, tables = whole[before], np.bincount(whole, tables)
        count, kept = count[: len(vocabulary)], kept[: len(vocabulary)]
        starts = np.cumsum(lengths) - lengths
        hit, drawn = count > 0, 10.0 ** spelled.astype(np.float64)
        base = np.log10((count + 1) / (totals["n"] + totals["v"] + 1))
        columns = [lengths, np.add.reduceat(hit[tokens].astype(np.int64), starts), np.add.reduceat(base[tokens], starts)]
        for new in (np.where(hit, drawn, totals["unseen"]), drawn):
            parent = (kept + (STRENGTH + DISCOUNT * totals["top"]) * new) / (STRENGTH + totals["sent"])
            chance = (own + (STRENGTH + DISCOUNT * tables[before]) * parent[word]) / (STRENGTH + count[before])
            # Very long words can be less likely than a double can hold.
            columns.append(np.add.reduceat(np.log10(np.maximum(chance, 1e-300))[at], starts))
        kinds = [pa.int64()] * 2 + [pa.float64()] * 3
        arrays = [pa.array(ids, mask=missing), pa.array(training), *(pa.array(c).cast(t) for c, t in zip(columns, kinds))]
        return pa.table(arrays, [field.split()[0] for field in RESULT.split(", ")])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 probability of every text of ``docs(doc_id, text, training)``.

    The model learns from all rows with ``training`` true. Tokens are the words,
    A-Z folded, and one end per text. Returns one row per input row: ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (an add-one unigram model, for comparison),
    ``score`` and ``open_score``; ``10 ** (-score / n_tokens)`` is the perplexity.
    Both ``base_score`` and ``score`` count all words unseen in training as one
    event, so they compare directly; ``open_score`` tells such words apart by
    their spelling, which ranks gibberish low.

    Null and empty texts are just an end. Rows with a null ``doc_id`` are scored
    like others, a null ``training`` counts as false, repeated rows are learnt
    and scored each time, and other columns are ignored. Without any training
    row only the spelling model speaks.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("training", F.lit(False)).alias("training"),
        F.col("text").cast("binary").alias("text"),
    )
    spelling = spark.sparkContext.broadcast(spelling_model(texts.filter("training")))

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = new_shared_path(spark, name)
        table.write.option("compression", "none").parquet(path)  # packed values are compressed
        return spark.read.schema(table.schema).parquet(path)

    blocks = stored(texts.mapInArrow(_blocks(spelling), BLOCKS), "text-blocks")
    shares = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // SHARE_TOKENS
    frequent = np.zeros(0, np.uint64)
    if shares > 1:
        common = blocks.select(F.explode("frequent").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        found = common.filter(F.col("n") * 2 > blocks.count()).collect()  # 2 * FREQUENT words at most
        frequent = np.array([word for word, _ in found], np.int64).view(np.uint64)
    cells = blocks.select("block", "data").mapInArrow(_cells(shares, frequent), CELLS)
    merged = stored(cells.groupBy("share").applyInArrow(_merge(shares), MERGED), "pair-counts")
    n, v, spelled = merged.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "v", "spelled"))).first()

    seated = merged.filter("block is null").select("share", "source", "data")
    seating = stored(seated.groupBy("share").applyInArrow(_gibbs(v), SEATING), "word-seating")
    sent, top = seating.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("sent", "top"))).first()
    totals = {"n": n, "v": v, "unseen": max(1 - spelled, 1e-6), "sent": sent, "top": top}

    asked = merged.filter("block is not null").select("share", "block", "data")
    answers = asked.groupBy("share").cogroup(seating.select("share", "source", "data").groupBy("share")).applyInArrow(_answer, CELLS)
    scored = blocks.select("block", "data").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(shares, frequent, totals), RESULT)
    return scored.withColumn("train_tokens", F.lit(n).cast("long"))
