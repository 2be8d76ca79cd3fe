"""Company-registry snapshots: the newest copy of each table, and the capital text parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import unicode_trim


def newest_snapshot(df: DataFrame):
    """The largest snapshot date ``data`` of a registry table (one scalar), or None when empty."""
    return df.agg(F.max("data").alias("d")).first()["d"]


def at_snapshot(df: DataFrame, snapshot) -> DataFrame:
    """Rows of one snapshot; the literal date reaches the Parquet scan as a pushed filter and, on a
    table partitioned by ``data``, prunes every other snapshot."""
    if snapshot is None:
        return df.where(F.lit(False))
    return df.where(F.col("data") == F.lit(snapshot))


def cnae7(code: Column) -> Column:
    """Industry code restored to seven characters: left-padded with zeros, longer text cut."""
    return F.lpad(code, 7, "0")


def latest_establishments(est: DataFrame, snapshot=None) -> DataFrame:
    snap = newest_snapshot(est) if snapshot is None else snapshot
    return at_snapshot(est, snap).select(
        "data", "cnpj_basico", "cnpj_ordem", cnae7(F.col("cnae_fiscal_principal")).alias("cnae7"),
        "situacao_cadastral", "data_inicio_atividade", "data_situacao_cadastral",
    )


def latest_companies(comp: DataFrame, snapshot=None) -> DataFrame:
    snap = newest_snapshot(comp) if snapshot is None else snapshot
    return at_snapshot(comp, snap).select("data", "cnpj_basico", "capital_social", "porte")


def parse_capital(text: Column) -> Column:
    """Capital as ``decimal(38,2)``: a plain number with optional minus and '.' decimals; any other
    spelling ('1.500,00', 'n/d', '') is null."""
    t = unicode_trim(text)
    return F.when(t.rlike("^-?[0-9]+(\\.[0-9]+)?$"), t.try_cast("decimal(38,2)"))
