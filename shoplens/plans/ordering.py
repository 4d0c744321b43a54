"""Order and payment jobs over the stored orders, payments and command log of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def _tables(spark, tables_dir):
    return (read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "payments"),
            read_table(spark, tables_dir, "order_commands"))


def open_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.open_payments(*_tables(spark, tables_dir))


def resolve_active_payments(spark: SparkSession, tables_dir: str,
                            now: dt.datetime = orders.DEFAULT_NOW) -> DataFrame:
    stored_orders, payments, _ = _tables(spark, tables_dir)
    return orders.resolve_active_payments(stored_orders, payments, now)


def check_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, payments, commands = _tables(spark, tables_dir)
    return orders.check_confirmations(commands, payments)


def store_order_replay(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Replay the order commands; write the final orders and the outcome of every command."""
    stored_orders, _, commands = _tables(spark, tables_dir)
    orders.final_orders(stored_orders, commands).write.parquet(f"{out_dir}/orders")
    orders.order_outcomes(orders.order_replay(stored_orders, commands)).write.parquet(f"{out_dir}/outcomes")
    return {t: spark.read.parquet(f"{out_dir}/{t}") for t in ("orders", "outcomes")}


def replay_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final orders after the order commands (outcomes are stored beside them)."""
    return store_order_replay(spark, tables_dir, run_dir(spark, "replay_orders"))["orders"]


def store_command_replay(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Apply the whole command log to orders and payments; write all three tables."""
    replay = orders.replay_commands(*_tables(spark, tables_dir),
                                    read_table(spark, tables_dir, "payment_ids"))
    replay.write.parquet(f"{out_dir}/_replay")
    final_orders, final_payments, outcomes = orders.split_replay(
        spark.read.parquet(f"{out_dir}/_replay"))
    final_orders.write.parquet(f"{out_dir}/orders")
    final_payments.write.parquet(f"{out_dir}/payments")
    outcomes.write.parquet(f"{out_dir}/outcomes")
    return {t: spark.read.parquet(f"{out_dir}/{t}") for t in ("orders", "payments", "outcomes")}


def replay_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final payments after the whole command log, orders moving with them."""
    return store_command_replay(spark, tables_dir, run_dir(spark, "replay_payments"))["payments"]


def replay_order_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-command outcomes of the whole job; orders and payments are written beside them."""
    return store_command_replay(spark, tables_dir,
                                run_dir(spark, "replay_order_commands"))["outcomes"]


def reconcile_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the whole command log, every order to refund or collect for."""
    replay = store_command_replay(spark, tables_dir, run_dir(spark, "reconcile_charges"))
    return orders.charge_differences(replay["orders"], replay["payments"], replay["outcomes"], read_table(spark, tables_dir, "order_commands"))
