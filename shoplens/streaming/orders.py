"""Streaming replay of the order and payment command log.

Each micro-batch of commands is folded onto the current state of the
orders it touches (the same fold as ``operators.orders.replay_commands``).
State is kept as versions: batch n writes the new rows of the orders and
payments it changed, and its outcomes, as committed attempts of batch n
(``streaming.attempts``).  The state of an order is its row from the highest
batch, or the stored table (``base``) when no batch touched it.  A batch
reads only versions below its own number, so a replay after a failure
writes the same rows again and readers take one committed attempt.  Only the
touched orders are read and written, so a batch costs in proportion to its
commands, not to the number of orders.  Commands apply in arrival order
across batches and in (issued_at, command_id) order within a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import orders
from shoplens.streaming.attempts import read_committed, write_batch


def _latest(base: DataFrame, history_dir: str, spark: SparkSession, batch_id: int,
            keys: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Newest row per id among base (version -1) and batches before batch_id."""
    rows = base.select(*columns).withColumn("batch_id", F.lit(-1).cast("long"))
    history = read_committed(spark, history_dir, below=batch_id)
    if history is not None:
        rows = rows.unionByName(history.select(*columns, "batch_id"))
    touched = rows.join(keys.withColumnRenamed("order_id", key), key, "left_semi")
    return (touched.groupBy("id").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in columns]))


def replay_batch(commands: DataFrame, batch_id: int, base_orders: DataFrame,
                 base_payments: DataFrame, payment_ids: DataFrame, state_dir: str) -> None:
    """Fold one batch of commands onto the state of the orders it touches."""
    spark = commands.sparkSession
    applied = read_committed(spark, f"{state_dir}/outcomes", below=batch_id)
    if applied is not None:
        # A command redelivered in a later batch was applied already.
        commands = commands.join(applied.select("command_id"), "command_id", "left_anti")
    owners = orders.payment_owners(base_payments, payment_ids)
    keyed = commands.join(owners, "payment_id", "left").select(
        F.coalesce(F.when(F.col("command").isin("CONFIRM_PAYMENT", "EXPIRE_PAYMENT"),
                          F.col("p_order")), F.col("order_id")).alias("order_id"))
    keys = keyed.distinct()
    cur_orders = _latest(base_orders, f"{state_dir}/orders", spark, batch_id, keys, "id",
                         orders.ORDER_COLUMNS)
    cur_payments = _latest(base_payments, f"{state_dir}/payments", spark, batch_id, keys,
                           "order_id", orders.PAYMENT_COLUMNS)
    replay = orders.replay_commands(cur_orders, cur_payments, commands,
                                    payment_ids.join(keys, "order_id", "left_semi"))
    out = f"{state_dir}/_replay/{batch_id}-{uuid.uuid4().hex}"
    replay.write.parquet(out)
    new_orders, new_payments, outcomes = orders.split_replay(spark.read.parquet(out))
    for name, df in (("orders", new_orders), ("payments", new_payments),
                     ("outcomes", outcomes)):
        write_batch(df, f"{state_dir}/{name}", batch_id)


def current_state(spark: SparkSession, base_orders: DataFrame, base_payments: DataFrame,
                  state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(orders, payments) as of the last completed batch."""
    def latest(base, name, columns):
        rows = base.select(*columns).withColumn("batch_id", F.lit(-1).cast("long"))
        history = read_committed(spark, f"{state_dir}/{name}")
        if history is not None:
            rows = rows.unionByName(history.select(*columns, "batch_id"))
        return (rows.groupBy("id").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
                .select(*[F.col(f"r.{c}").alias(c) for c in columns]))
    return (latest(base_orders, "orders", orders.ORDER_COLUMNS),
            latest(base_payments, "payments", orders.PAYMENT_COLUMNS))


def start_order_replay(command_stream: DataFrame, base_orders: DataFrame,
                       base_payments: DataFrame, payment_ids: DataFrame, state_dir: str,
                       checkpoint_dir: str, trigger: dict | None = None):
    return (command_stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, bid: replay_batch(df, bid, base_orders, base_payments,
                                                       payment_ids, state_dir))
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
