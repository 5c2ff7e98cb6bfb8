"""Related articles: for each article, the others whose TF-IDF words are most alike.

Comparing all pairs is out of the question for a large corpus, so likely
neighbours are first brought together, and only they are compared, exactly:

1. *Sorted signatures.*  Each article draws a few of its words at random, heavy ones
   first, where equal words have equal luck in every article.  Articles sorted by
   their drawn words stand near others that share them.  This is done
   ``DRAWS`` times over.
2. *Blocks.*  ``BLOCK`` articles in a row are compared with each other as one matrix
   product.  Work and memory thus grow with the number of articles alone, and a word
   or text that a third of them share makes no task larger.
3. *Neighbours of neighbours.*  Articles that have a neighbour in common are sorted
   next to each other and compared in the same way.

Similarities are always exact; nearer articles can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.functions.scoring import floored_idf, integer_ratio
from lexiscan.operators.articles import distinct_bodies
from lexiscan.sources.sinks import materialize

DRAWS = 4
DRAWN_WORDS = 4
BLOCK = 256
#: Blocks that one task compares.
TASK_BLOCKS = 4
#: Words in at least one of this many articles are joined by broadcast: with w
#: different words in an average article, there are at most w times as many.
FREQUENT = 1000
_COLUMNS = 8192


def word_weights(bodies: DataFrame) -> DataFrame:
    """``url, words, weights`` of ``url, body``: each word's hash, and its occurrences times its idf.

    Words without weight, and articles without any other word, are left out.
    """
    found = bodies.select("url", F.explode(F.array_remove(F.split("body", " "), "")).alias("word"))
    counts = materialize(
        found.groupBy("url", F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("n")), "article_words"
    )
    corpus = bodies.count()
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = materialize(df.select("word", "df", floored_idf(integer_ratio(F.lit(corpus), "df")).alias("idf")), "article_idf")
    frequent = F.col("df") * FREQUENT >= corpus
    # The frequent words would make the join on words lopsided, so they are looked up on the way.
    known = counts.join(F.broadcast(idf.where(frequent).drop("df")), "word", "left")
    rare = known.where("idf is null").drop("idf").join(idf.where(~frequent).drop("df"), "word")
    weighted = known.where("idf > 0").unionByName(rare.where("idf > 0"))
    entries = F.collect_list(F.struct("word", (F.col("n") * F.col("idf")).alias("weight")))
    return weighted.groupBy("url").agg(entries.alias("e")).select(
        "url", F.col("e.word").alias("words"), F.col("e.weight").alias("weights")
    )


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in order, ``size`` at a time."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, size - rows))
            batch = batch.slice(size - rows)
            rows += held[-1].num_rows
            if rows == size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def cosines(owner: np.ndarray, words: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Cosine of each two of ``n`` articles, given the owner, word and weight of every entry."""
    weights = weights / np.sqrt(np.bincount(owner, weights**2, n))[owner]
    _, column, seen = np.unique(words, return_inverse=True, return_counts=True)
    shared = seen > 1
    use = shared[column]
    owner, weights, column = owner[use], weights[use], (np.cumsum(shared) - 1)[column[use]]
    result = np.zeros((n, n))
    for first in range(0, int(shared.sum()), _COLUMNS):
        part = (column >= first) & (column < first + _COLUMNS)
        matrix = np.zeros((n, _COLUMNS))
        matrix[owner[part], column[part] - first] = weights[part]
        result += matrix @ matrix.T
    return result


def _closest(k: int, size: int):
    def run(batches):
        for block in _blocks(batches, size):
            # An article can stand in a block more than once.
            urls, first = np.unique(np.array(block["url"].to_pylist(), object), return_index=True)
            words, weights = (block[name].combine_chunks().take(pa.array(first)) for name in ("words", "weights"))
            owner = np.repeat(np.arange(len(urls)), words.value_lengths().to_numpy())
            words, weights = words.flatten().to_numpy(), weights.flatten().to_numpy()
            cosine = cosines(owner, words, weights, len(urls))
            np.fill_diagonal(cosine, 0)
            best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
            near = np.take_along_axis(cosine, best, 1)
            row, place = np.nonzero(near > 0)
            found = {"url": urls[row], "related_url": urls[best[row, place]]}
            columns = {name: pa.array(values, pa.string()) for name, values in found.items()}
            yield pa.record_batch(columns | {"similarity": pa.array(near[row, place], pa.float64())})

    return run


def _compare(vectors: DataFrame, order: list[str], rows: int, k: int, block: int) -> DataFrame:
    """The ``k`` nearest of each article among those of its block, in the order of ``order``."""
    tasks = rows // (block * TASK_BLOCKS) + 1
    # The url breaks ties, so that many equal keys still spread over several tasks.
    keys = [*order, F.xxhash64("url")]
    ordered = vectors.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).select("url", "words", "weights")
    return ordered.mapInArrow(_closest(k, block), "url string, related_url string, similarity double")


def _best(pairs: DataFrame, k: int) -> DataFrame:
    once = pairs.groupBy("url", "related_url").agg(F.max("similarity").alias("similarity"))
    nearest = Window.partitionBy("url").orderBy(F.desc("similarity"), "related_url")
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def _signature(draw: int):
    """The ``DRAWN_WORDS`` luckiest words; a word's chance to lead grows with its weight."""
    luck = lambda word: (F.pmod(F.xxhash64(word, F.lit(draw)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
    drawn = F.zip_with("words", "weights", lambda w, x: F.struct((-F.log(luck(w)) / (x * x)).alias("wait"), w.alias("word")))
    return F.slice(F.array_sort(drawn), 1, DRAWN_WORDS)["word"]


def nearest_articles(bodies: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``url, rank, related_url, similarity``: up to ``k`` other articles with the most similar words.

    ``bodies`` has one row per ``url``, with its cleaned ``body``.  Articles that share no weighted
    word are never related; an article without one, or without a body, gets no row.
    """
    vectors = materialize(word_weights(bodies), "article_vectors")
    rows = vectors.count()
    draws = F.array(*[F.struct(F.lit(d).alias("draw"), _signature(d).alias("drawn")) for d in range(DRAWS)])
    drawn = vectors.select("*", F.explode(draws).alias("s")).select("*", "s.draw", "s.drawn")
    first = materialize(_best(_compare(drawn, ["draw", "drawn"], rows * DRAWS, k, block), k), "near_articles")
    # An article meets all that it is near to, and all that are near to it, once under each neighbour.
    meetings = [first.select("url", F.col("related_url").alias("at")), first.select(F.col("related_url").alias("url"), F.col("url").alias("at"))]
    meetings.append(vectors.select("url", F.col("url").alias("at")))
    met = vectors.join(reduce(DataFrame.unionByName, meetings).distinct(), "url")
    second = _compare(met, ["at"], rows * (2 * k + 1), k, block)
    return _best(first.drop("rank").unionByName(second), k).select("url", "rank", "related_url", "similarity")


def related_articles(responses: DataFrame, k: int = 5) -> DataFrame:
    """Further reading for each distinct article of the news responses (see :func:`nearest_articles`)."""
    return nearest_articles(distinct_bodies(responses).select("url", "body"), k)
