"""Integrity rules as table checks.

Parquet tables accept NULLs, repeated keys and orphans, so each rule of the
normalized and dimensional schemas is a DataFrame of its violations. Each check
scans its table once: per-row checks explode an array of the failed rule names,
uniqueness is a partially aggregated count, and foreign keys are anti-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from memberstar.operators.validate import AGE_RANGE, BMI_RANGE, CHILDREN_RANGE, REGIONS, SEXES, SMOKER_VALUES

# Legal statuses of a policy.
POLICY_STATUSES = ("active", "expired", "cancelled")

# Required columns per core table, and the key that identifies a row.
REQUIRED_COLUMNS = {
    "person": ("person_id", ("age", "sex", "region", "children", "created_at")),
    "health_profile": ("person_id", ("bmi", "smoker", "updated_at")),
    "insurance_policy": ("policy_id", ("person_id", "policy_number", "policy_start_dt", "policy_status", "created_at")),
    "policy_charge": ("policy_id", ("annual_charge", "currency_code")),
}


def domain_rules() -> dict[str, tuple[str, list[tuple[str, Column]]]]:
    """Per table: key column and (constraint name, predicate that must not be false)."""
    return {
        "person": ("person_id", [
            ("CK_person_age", F.col("age").between(*AGE_RANGE)),
            ("CK_person_children", F.col("children").between(*CHILDREN_RANGE)),
            ("CK_person_sex", F.col("sex").isin(*SEXES)),
            ("CK_person_region", F.col("region").isin(*REGIONS)),
        ]),
        "health_profile": ("person_id", [
            ("CK_health_bmi", F.col("bmi").between(*BMI_RANGE)),
            ("CK_health_smoker", F.col("smoker").isin(*SMOKER_VALUES)),
        ]),
        "insurance_policy": ("policy_id", [
            ("CK_policy_status", F.col("policy_status").isin(*POLICY_STATUSES)),
        ]),
        "policy_charge": ("policy_id", [
            ("CK_charge_amount", F.col("annual_charge") >= 0),
        ]),
    }


# Unique columns of the core and warehouse tables.
UNIQUE_COLUMNS = (
    ("person", "person_id"),
    ("health_profile", "person_id"),
    ("insurance_policy", "policy_id"),
    ("insurance_policy", "policy_number"),
    ("policy_charge", "policy_id"),
    ("dim_person", "person_key"),
    ("dim_person", "person_id"),
    ("dim_sex", "sex_key"),
    ("dim_sex", "sex"),
    ("dim_smoker", "smoker_key"),
    ("dim_smoker", "smoker"),
    ("dim_region", "region_key"),
    ("dim_region", "region"),
    ("dim_date", "date_key"),
)

# Foreign keys: name, child table, child column, child row key, parent table, parent column.
FOREIGN_KEYS = (
    ("FK_health_person", "health_profile", "person_id", "person_id", "person", "person_id"),
    ("FK_policy_person", "insurance_policy", "person_id", "policy_id", "person", "person_id"),
    ("FK_charge_policy", "policy_charge", "policy_id", "policy_id", "insurance_policy", "policy_id"),
    ("FK_dim_person_sex", "dim_person", "sex_key", "person_key", "dim_sex", "sex_key"),
    ("FK_dim_person_smoker", "dim_person", "smoker_key", "person_key", "dim_smoker", "smoker_key"),
    ("FK_dim_person_region", "dim_person", "region_key", "person_key", "dim_region", "region_key"),
)


def _explode_names(df: DataFrame, key: str, named: Sequence[tuple[str, Column]], out: str) -> DataFrame:
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]))
    return df.select(F.col(key).cast("bigint").alias("key_value"), F.explode(failed).alias(out))


def null_violations(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, key_value) for every NULL in a required column."""
    found = _explode_names(df, key, [(c, F.col(c).isNull()) for c in columns], "column_name")
    return found.select(F.lit(table).alias("table_name"), "column_name", "key_value")


def rule_violations(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(constraint_name, key_value) for every row a rule rejects; an unknown result passes."""
    found = _explode_names(df, key, [(n, ~F.coalesce(p, F.lit(True))) for n, p in rules], "constraint_name")
    return found.select("constraint_name", "key_value")


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, value, copies) for every non-null value held by two or more rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("_v").cast("string").alias("value"), "copies")
    )


def repeated_where_present(df: DataFrame, column: str) -> DataFrame:
    """Filtered uniqueness: non-null values of ``column`` held by two or more rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def orphan_rows(child: DataFrame, child_col: str, child_key: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """(constraint_name, key_value, missing_value) for child rows whose non-null reference has no parent."""
    refs = child.filter(F.col(child_col).isNotNull()).select(
        F.col(child_key).cast("bigint").alias("key_value"), F.col(child_col).alias("_ref")
    )
    parents = parent.select(F.col(parent_col).alias("_ref"))
    return refs.join(parents, "_ref", "left_anti").select(
        F.lit(name).alias("constraint_name"), "key_value", F.col("_ref").cast("bigint").alias("missing_value")
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def core_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        null_violations(tables[t], t, key, cols) for t, (key, cols) in REQUIRED_COLUMNS.items() if t in tables
    ])


def core_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        rule_violations(tables[t], key, rules) for t, (key, rules) in domain_rules().items() if t in tables
    ])


def all_duplicate_values(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_values(tables[t], t, c) for t, c in UNIQUE_COLUMNS if t in tables])


def all_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        orphan_rows(tables[child], ccol, ckey, tables[parent], pcol, name)
        for name, child, ccol, ckey, parent, pcol in FOREIGN_KEYS
        if child in tables and parent in tables
    ])


def violation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(check_name, violations) for every check with at least one violating row.

    Uniqueness counts every row whose value is shared. Empty means publishable.
    """
    nulls = core_null_violations(tables).groupBy(
        F.concat(F.lit("NN_"), "table_name", F.lit("_"), "column_name").alias("check_name")
    ).agg(F.count(F.lit(1)).alias("violations"))
    rules = core_rule_violations(tables).groupBy(F.col("constraint_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations"))
    orphans = all_orphans(tables).groupBy(F.col("constraint_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("violations"))
    dups = all_duplicate_values(tables).groupBy(
        F.concat(F.lit("UQ_"), "table_name", F.lit("_"), "column_name").alias("check_name")
    ).agg(F.sum("copies").cast("bigint").alias("violations"))
    parts = [nulls, rules, orphans, dups]
    if "person" in tables:
        lineage = repeated_where_present(tables["person"], "stg_row_id").agg(
            F.sum("copies").cast("bigint").alias("violations")
        ).filter(F.col("violations").isNotNull()).select(F.lit("UX_person_stg_row_id").alias("check_name"), "violations")
        parts.append(lineage)
    return _union(parts)


# Declared text widths of the core tables' columns.
CORE_WIDTHS = {
    "person": {"sex": 10, "region": 20},
    "health_profile": {"smoker": 3},
    "insurance_policy": {"policy_number": 30, "policy_status": 10},
    "policy_charge": {"currency_code": 3},
}


def width_counts(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] = CORE_WIDTHS) -> DataFrame:
    """(check_name, violations) of texts longer than their declared width, one aggregate per table."""
    parts = []
    for t, cols in widths.items():
        if t not in tables:
            continue
        agg = tables[t].agg(*[F.count_if(F.char_length(c) > n).alias(f"_w{i}") for i, (c, n) in enumerate(cols.items())])
        pairs = ", ".join(f"'WD_{t}_{c}', _w{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(f"stack({len(cols)}, {pairs}) AS (check_name, violations)"))
    return _union(parts).filter(F.col("violations") > 0)


def key_domains(tables: dict[str, DataFrame], unique=UNIQUE_COLUMNS, foreign=FOREIGN_KEYS) -> list[list[tuple[str, str]]]:
    """Groups of (table, column) whose uniqueness and foreign-key rules compare the same values.

    Columns joined by a foreign key fall in one group; a unique column with no
    foreign key forms a group of its own. Only tables present are included.
    """
    edges = [((child, ccol), (parent, pcol)) for _, child, ccol, _, parent, pcol in foreign
             if child in tables and parent in tables]
    nodes = [n for n in unique if n[0] in tables]
    for a, b in edges:
        nodes += [a, b]
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in edges:
        group[root(a)] = root(b)
    domains: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for n in dict.fromkeys(nodes):
        domains.setdefault(root(n), []).append(n)
    return list(domains.values())


def key_domain_counts(tables: dict[str, DataFrame], domain: Sequence[tuple[str, str]]) -> DataFrame:
    """(check_name, violations) of the uniqueness and foreign-key rules on one group of key columns.

    The non-null values of every column in the group are tagged with their
    column and counted per value in one shuffle (partially aggregated, so a
    value held by many rows costs one partial row per task). A unique column
    violates on every row whose value has two or more rows in that column; a
    child column violates on every row whose value has no row in its parent.
    """
    tagged = None
    for i, (t, c) in enumerate(domain):
        part = tables[t].select(F.col(c).alias("_v"), F.lit(i).alias("_n")).filter(F.col("_v").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    per_value = tagged.groupBy("_v").agg(*[F.count_if(F.col("_n") == i).alias(f"_c{i}") for i in range(len(domain))])
    index = {n: i for i, n in enumerate(domain)}
    checks = []
    for t, c in UNIQUE_COLUMNS:
        if (t, c) in index:
            i = index[(t, c)]
            checks.append((f"UQ_{t}_{c}", F.sum(F.when(F.col(f"_c{i}") > 1, F.col(f"_c{i}")))))
    for name, child, ccol, _, parent, pcol in FOREIGN_KEYS:
        if (child, ccol) in index and (parent, pcol) in index:
            i, j = index[(child, ccol)], index[(parent, pcol)]
            checks.append((name, F.sum(F.when(F.col(f"_c{j}") == 0, F.col(f"_c{i}")))))
    totals = per_value.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(f"_k{k}") for k, (_, e) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', _k{k}" for k, (name, _) in enumerate(checks))
    return totals.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, violations)")


def key_blocks(tables: dict[str, DataFrame], domain: Sequence[tuple[str, str]]) -> DataFrame:
    """Per block of 64 neighbouring values and column i of ``domain``: its rows (_rows<i>) and a bit per value found (_bits<i>).

    Loaded keys are mostly consecutive, so a task passes on few blocks; scattered
    keys cost one block each, as if counted singly. So do keys that are not whole numbers.
    """
    whole = all(isinstance(tables[t].schema[c].dataType, IntegralType) for t, c in domain)
    none = F.lit(0).cast("bigint")
    tagged = []
    for i, (t, c) in enumerate(domain):
        keys = tables[t].select(F.col(c).alias("_v")).filter(F.col("_v").isNotNull())
        block = F.shiftright(F.col("_v").cast("bigint"), 6) if whole else F.col("_v")
        bit = F.expr("shiftleft(1L, CAST(_v & 63 AS INT))") if whole else F.lit(1).cast("bigint")
        tagged.append(keys.select(block.alias("_block"), bit.alias("_bit"), F.lit(i).alias("_n")))
    found = []
    for i in range(len(domain)):
        here = F.col("_n") == i
        found += [F.count_if(here).alias(f"_rows{i}"), F.bit_or(F.when(here, F.col("_bit")).otherwise(none)).alias(f"_bits{i}")]
    return _union(tagged).groupBy("_block").agg(*found)


def rules_hold(tables: dict[str, DataFrame], row_faults: dict[str, Sequence[Column]], unique=UNIQUE_COLUMNS,
               foreign=FOREIGN_KEYS) -> bool:
    """Whether no row meets a condition in ``row_faults`` and every uniqueness and foreign-key rule holds.

    It says no more than that, and so costs much less than counting violations: a
    column is unique when each of its :func:`key_blocks` has as many rows as bits,
    and it has no orphans when its parent has all its bits.
    """
    def any_of(conditions: Sequence[Column]) -> Column:
        return F.count_if(reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in conditions])).alias("n")

    faults = [tables[t].agg(any_of(conditions)) for t, conditions in row_faults.items()]
    for domain in key_domains(tables, unique, foreign):
        at = {column: i for i, column in enumerate(domain)}
        broken = [F.col(f"_rows{at[u]}") != F.bit_count(f"_bits{at[u]}") for u in unique if u in at]
        for _, child, child_col, _, parent, parent_col in foreign:
            if (child, child_col) in at and (parent, parent_col) in at:
                lacking = F.bitwise_not(f"_bits{at[parent, parent_col]}")
                broken.append(F.col(f"_bits{at[child, child_col]}").bitwiseAND(lacking) != 0)
        faults.append(key_blocks(tables, domain).agg(any_of(broken)))
    return _union(faults).filter(F.col("n") > 0).isEmpty()


def core_row_faults(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> dict[str, list[Column]]:
    """Per core table, what no row may meet: a missing value, a broken domain rule, a text over its width."""
    rules = domain_rules()
    return {
        t: [F.col(c).isNull() for c in REQUIRED_COLUMNS[t][1]] + [~p for _, p in rules.get(t, ("", []))[1]]
        + [F.char_length(c) > n for c, n in widths.get(t, {}).items()]
        for t in tables if t in REQUIRED_COLUMNS
    }


def core_rules_hold(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> bool:
    """Whether :func:`violation_counts` of the core tables is empty."""
    return rules_hold(tables, core_row_faults(tables, widths), (*UNIQUE_COLUMNS, ("person", "stg_row_id")))


def warehouse_rules_hold(tables: dict[str, DataFrame], require_columns: bool) -> bool:
    """Whether the dimensions' keys are unique, all references have their rows and, if asked, no column has problems."""
    fact = "fact_insurance_charge"
    row_faults = {fact: [F.col("person_key").isNull(), F.col("policy_start_date_key").isNull()]}
    if require_columns:
        row_faults = {t: [F.col(c).isNull() for c in tables[t].columns]
                     + [F.char_length(c) > n for c, n in WAREHOUSE_WIDTHS.get(t, {}).items()] for t in WAREHOUSE_KEYS}
    return rules_hold(tables, row_faults, (*UNIQUE_COLUMNS, (fact, "policy_id")), (
        *FOREIGN_KEYS,
        ("FK_fact_person", fact, "person_key", "policy_id", "dim_person", "person_key"),
        ("FK_fact_date", fact, "policy_start_date_key", "policy_id", "dim_date", "date_key"),
    ))


def violation_counts(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Same rows as :func:`violation_report`, counted with one aggregate per table for row rules.

    NOT NULL and domain checks of a table, and the text widths given in
    ``widths`` (as in :func:`width_counts`), are counted in a single scan with
    no shuffle of rows; uniqueness and foreign-key rules that compare the same
    key values share one shuffle per group of key columns (:func:`key_domains`).
    """
    parts = []
    rules = domain_rules()
    for t, df in tables.items():
        counted = []
        if t in REQUIRED_COLUMNS:
            counted += [(f"NN_{t}_{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[t][1]]
        if t in rules:
            counted += [(n, ~F.coalesce(p, F.lit(True))) for n, p in rules[t][1]]
        if widths and t in widths:
            counted += [(f"WD_{t}_{c}", F.char_length(c) > n) for c, n in widths[t].items()]
        if not counted:
            continue
        agg = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, cond) in enumerate(counted)])
        pairs = ", ".join(f"'{name}', _c{i}" for i, (name, _) in enumerate(counted))
        parts.append(agg.selectExpr(f"stack({len(counted)}, {pairs}) AS (check_name, violations)"))
    parts += [key_domain_counts(tables, domain) for domain in key_domains(tables)]
    if "person" in tables:
        parts.append(repeated_where_present(tables["person"], "stg_row_id").agg(
            F.sum("copies").cast("bigint").alias("violations")
        ).select(F.lit("UX_person_stg_row_id").alias("check_name"), "violations"))
    return _union(parts).filter(F.col("violations") > 0)


# Key column of each warehouse table; every column of these tables is required.
WAREHOUSE_KEYS = {
    "dim_date": "date_key",
    "dim_sex": "sex_key",
    "dim_smoker": "smoker_key",
    "dim_region": "region_key",
    "dim_person": "person_key",
    "fact_insurance_charge": "policy_id",
}

# Declared text widths of the warehouse tables' columns.
WAREHOUSE_WIDTHS = {
    "dim_date": {"month_name": 10, "day_name": 10},
    "dim_sex": {"sex": 10},
    "dim_smoker": {"smoker": 3},
    "dim_region": {"region": 20},
    "fact_insurance_charge": {"currency_code": 3},
}


def warehouse_column_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_value, problem) for NULLs ('missing') and texts over their width ('too long')."""
    parts = []
    for t, key in WAREHOUSE_KEYS.items():
        found = [(c, "missing", F.col(c).isNull()) for c in tables[t].columns]
        found += [(c, "too long", F.char_length(c) > n) for c, n in WAREHOUSE_WIDTHS.get(t, {}).items()]
        problems = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"))) for c, p, cond in found]))
        rows = tables[t].select(F.col(key).cast("bigint").alias("key_value"), F.explode(problems).alias("_p"))
        parts.append(rows.select(F.lit(t).alias("table_name"), "_p.column_name", "key_value", "_p.problem"))
    return _union(parts)


def cascade_delete(tables: dict[str, DataFrame], doomed_persons: DataFrame) -> dict[str, DataFrame]:
    """Remove persons with their profiles, their policies and those policies' charges.

    ``doomed_persons`` holds the person_id values to delete. Other rows,
    orphans included, are kept.
    """
    ids = doomed_persons.select("person_id")
    doomed_policies = tables["insurance_policy"].join(ids, "person_id", "left_semi").select("policy_id")
    kept = {
        "person": tables["person"].join(ids, "person_id", "left_anti"),
        "health_profile": tables["health_profile"].join(ids, "person_id", "left_anti"),
        "insurance_policy": tables["insurance_policy"].join(ids, "person_id", "left_anti"),
        "policy_charge": tables["policy_charge"].join(doomed_policies, "policy_id", "left_anti"),
    }
    return {name: df.select(*tables[name].columns) for name, df in kept.items()}
