"""Mixing sources to target weights by Sainte-Lague apportionment.

A mix is made of blocks of equally many words. Sources get whole numbers of blocks by highest
quotients, and so do the shards of each source. Each shard holds its documents in a seeded order;
the blocks taken are the first ones of that order, and shards that give more words than they have
start over, so a document's share is known without spelling blocks out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group dealt to its rows by Sainte-Lague's method.

    Seats go to the highest quotients ``votes / (2 * s + 1)``, where ``s`` counts the seats a row
    already has; ``order`` breaks ties. ``seats`` is the same in all rows of a group. Rows without
    votes get none.

    Only quotients near the deciding one are compared: a row's quota lies between what a divisor
    slightly too large and one slightly too small would give it, so a group adds about two rows
    for each of its own, however many seats there are.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) / F.sum(votes).over(group)
    parties = parties.withColumn("__n", F.count("*").over(group)).withColumn("__share", F.coalesce(share, F.lit(0.0)))
    spare = F.col("__n") / 2 + 1
    parties = (parties.withColumn("__low", F.greatest(F.floor(F.col("__share") * (F.col(seats) - spare) + 0.5), F.lit(0)))
               .withColumn("__high", F.when(F.col("__share") > 0, F.floor(F.col("__share") * (F.col(seats) + spare) + 0.5) + 1).otherwise(0)))
    open_seats = parties.withColumn("__open", F.col(seats) - F.sum("__low").over(group))
    quotients = (open_seats.where("__high > __low")
                 .select(*within, *[c for c in order if c not in within], "__open", "__share", F.explode(F.sequence("__low", F.col("__high") - 1)).alias("__s"))
                 .withColumn("__rank", F.row_number().over(group.orderBy(F.desc(F.col("__share") / (2 * F.col("__s") + 1)), *order, "__s")))
                 .where("__rank <= __open").groupBy(*dict.fromkeys([*within, *order])).agg(F.count("*").alias("__won")))
    keys = list(dict.fromkeys([*within, *order]))
    won = quotients.select("__won", *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)])
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"__key{i}"))
    return (parties.join(won, same, "left").select(*parties.columns, "__won")
            .withColumn("quota", (F.col("__low") + F.coalesce("__won", F.lit(0))).cast("long"))
            .drop("__n", "__share", "__low", "__high", "__won"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes(source, size)``.

    Sources in the order of their code points, null last, take the ``weights`` in turn. They share
    ``share`` times all words by weight; a source stops at ``most_repeats`` times its own words
    and the others share the excess by weight. The result has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    # Sources fill up in the order of how little room they have for their weight. A source is
    # full if what is left for it and all later ones would give it more than it can take.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    level = (F.col("all_words") - F.col("earlier_room")) / F.col("later_weight")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("all_words", F.least(F.sum("source_size").over(everyone) * F.lit(float(share)), F.sum("room").over(everyone)))
            .withColumn("earlier_room", F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("later_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
            .withColumn("last_level", F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "level"))).over(everyone)["level"])
            .select("source", "source_size", F.when(F.col("full"), F.col("room")).otherwise(F.col("last_level") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: list[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                seed: int = 42, block_words: int = 64, shard_words: int = 2_000_000) -> DataFrame:
    """``id, size, source, source_size, target, taken`` for every document.

    ``size`` is the number of words of the text (null: 0) and ``taken`` how many the mix takes,
    repeats counted; no document gives more than ``most_repeats`` times its size. A source's taken
    words differ from its target by less than a block for each of its shards. Runs with the same
    seed agree. Rows without words take nothing, and an empty table gives an empty result.

    ``shard_words`` is the volume that one task puts in order; large sources have many shards.
    """
    return _mixed(documents, id_col, text_col, source_col, weights, share, most_repeats, seed, block_words, shard_words).drop("copy")


def _mixed(documents: DataFrame, id_col: str, text_col: str, source_col: str, weights: list[float], share: float,
           most_repeats: float, seed: int, block_words: int = 64, shard_words: int = 2_000_000) -> DataFrame:
    """The mix, with a hash of each document's text as ``copy``."""
    spread = F.xxhash64(F.lit(seed), F.col("id"), F.col("copy"))
    docs = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                            F.xxhash64(text_col).alias("copy"))
    targets = source_targets(docs, list(weights), share, most_repeats).withColumnRenamed("source", "name")
    # One row for each source. Spark broadcasts it only if its measured size is small.
    docs = (docs.join(targets, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
            .withColumn("shards", F.ceil(F.greatest("source_size", F.lit(1)) / shard_words))
            .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("copy")), "shards"))
            .withColumn("order", spread))

    shards = docs.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = targets.withColumn("all", F.lit(1)).withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = apportion(sources, "target", "blocks", ["all"], ["name"]).select(F.col("name").alias("of"), F.col("quota").alias("source_blocks"))
    shards = shards.join(sources, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    quotas = (apportion(shards, "shard_size", "source_blocks", ["source"], ["shard"])
              .select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size", "quota"))

    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.least(F.col("quota") * block_words, (F.col("shard_size") * most_repeats).cast("long"))
    rounds = F.floor(F.col("words") / F.col("shard_size"))
    rest = F.col("words") - F.col("rounds") * F.col("shard_size") - F.col("before")
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("rest"), F.col("size")))
    return (docs.withColumn("before", before)
            .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")
            .withColumn("words", words).withColumn("rounds", rounds).withColumn("rest", rest)
            .select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"), "copy"))


def take_mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: list[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """The documents that make up the mix, all columns kept.

    A document taken more than once gives a row each time. Texts stay whole: where a block ends
    inside a document, it is taken if at least half of it lies in the block. Documents of which
    nothing is taken are left out. Rows without an id take part like others, and rows that repeat
    an id and its text are taken equally often.
    """
    mix = _mixed(documents, id_col, text_col, source_col, weights, share, most_repeats, seed)
    times = F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int")
    chosen = (mix.where("size > 0").groupBy(F.col(id_col).alias("__id"), F.col("copy").alias("__copy")).agg(times.alias("__times"))
              .where("__times > 0"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__copy"))
    return (documents.join(chosen, same).withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
