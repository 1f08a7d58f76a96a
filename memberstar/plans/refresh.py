"""Nightly loads that bring new files through every layer into an existing warehouse.

A member file only ever adds persons, so each layer grows by the load's own
rows: the core tables, new calendar days, new lookup values, the persons'
dimension rows and their facts. All of them are folders of one load, published
by one commit-log row, and rows of earlier loads are never written again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberstar.operators import dimensions, facts
from memberstar.operators.keys import assign_dense_keys
from memberstar.plans.append_load import WAREHOUSE_SEQUENCES, AppendStore, next_ids, write_core_load
from memberstar.plans.warehouse import check_warehouse
from memberstar.sources.intake import first_deliveries
from memberstar.sources.tables import LOOKUP_TABLES, empty_table

# Which core table a lookup's values come from, and the column.
LOOKUP_SOURCES = {"dim_sex": ("person", "sex"), "dim_smoker": ("health_profile", "smoker"), "dim_region": ("person", "region")}


def refresh_warehouse(lines: DataFrame, store: AppendStore, load: str, run_ts: _dt.datetime) -> bool:
    """Load those files of ``lines`` that no earlier load took; False when there are none.

    Ids and keys continue after the largest of earlier loads. The load's rows are
    checked against each other, the whole calendar and the whole lookups before
    publishing; keys of persons and facts cannot meet earlier ones, since all
    new ones are larger. The largest keys stand in the commit log, so persons and
    facts of earlier loads are not read.
    """
    if load in store.loads():
        return False
    spark = store.spark
    known = store.read("loaded_files")
    if known is not None:
        lines = lines.join(known.select("file_name"), "file_name", "left_anti")
    files = store.write(first_deliveries(lines).select("file_name", F.lit(load).alias("loaded_by")), load, "loaded_files")
    if files.isEmpty():
        return False
    core, marks = write_core_load(lines, store, load, run_ts)

    new, whole = {}, {}
    for name in ("dim_date", *LOOKUP_TABLES):
        earlier = store.read(name)
        whole[name] = empty_table(spark, name) if earlier is None else earlier
    if core["insurance_policy"].isEmpty():
        days = whole["dim_date"].limit(0)
    else:
        calendar = dimensions.build_calendar(dimensions.date_bounds(core["insurance_policy"]))
        days = dimensions.missing_days(whole["dim_date"], calendar)
    new["dim_date"] = store.write(days, load, "dim_date")
    for name, (table, column) in LOOKUP_SOURCES.items():
        new[name] = store.write(dimensions.new_members(whole[name], core[table], column, f"{column}_key"), load, name)
    whole = {name: whole[name].unionByName(new[name]) for name in new}

    source = dimensions.merge_source(
        dimensions.person_attributes(core["person"], core["health_profile"]), *[whole[n] for n in LOOKUP_TABLES])
    first = next_ids(store, before=load)
    people = assign_dense_keys(source, ["person_id"], "person_key", start=first["dim_person"])
    people = people.withColumn("created_utc", F.lit(run_ts).cast("timestamp")).select(*dimensions.PERSON_DIM_COLUMNS)
    whole["dim_person"] = store.write(people, load, "dim_person")
    fact = facts.load_fact(core["insurance_policy"], core["policy_charge"], whole["dim_person"], whole["dim_date"], run_ts,
                           first_fact_id=first["fact_insurance_charge"])
    whole["fact_insurance_charge"] = store.write(fact, load, "fact_insurance_charge")
    check_warehouse(whole, require_columns=True)
    keys = {column: first[table] - 1 + whole[table].count() for table, column in WAREHOUSE_SEQUENCES.items()}
    store.publish(load, marks | keys)
    return True


def facts_with_lineage(store: AppendStore) -> DataFrame:
    """Every fact with the file and line it came from and the load that brought it."""
    person = store.read("person").select("person_id", F.col("stg_row_id").alias("row_id"))
    return (
        store.read("fact_insurance_charge")
        .join(store.read("dim_person").select("person_key", "person_id"), "person_key")
        .join(person, "person_id")
        .join(store.read("insurance_raw").select("row_id", "file_name", "line_no"), "row_id")
        .join(store.read("loaded_files"), "file_name")
        .select("policy_id", "file_name", "line_no", "loaded_by", "person_key", "policy_start_date_key", "annual_charge")
    )
