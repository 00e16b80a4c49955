"""Search for keys that nobody declared: columns that determine others, and columns that refer to another table.

Both allow for a share of dirty rows. All column sets of one size are measured in
one pass: rows are first counted by their values, combined map-side, so a common value
costs no more than a rare one. Only the totals of each column set reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SHARE = 0.02

Dependency = tuple[tuple[str, ...], str]


def dependency_errors(df: DataFrame, candidates: set[Dependency]) -> dict[Dependency, float]:
    """For each (columns X, column Y): the least share of rows to remove so that rows equal in X are equal in Y.

    Every X must have the same number of columns. Rows with a null in X aren't counted; in Y, null equals null.
    An X without counted rows is left out.
    """
    names = df.columns
    size, n = len(next(iter(candidates))[0]), len(names)
    place = {name: i for i, name in enumerate(names)}
    # Spark numbers a grouping set by the columns that it lacks, the first column having the highest bit.
    absent = lambda columns: sum(1 << (n - 1 - i) for i in range(n) if names[i] not in columns)
    code = {absent({*x, y}) * n + place[y]: (x, y) for x, y in candidates}
    value = [f"c{i}" for i in range(n)]
    sets = [[value[place[c]] for c in columns] for columns in sorted({tuple(sorted({*x, y})) for x, y in candidates})]
    counted = df.toDF(*value).groupingSets(sets, *value).agg(F.grouping_id().alias("absent"), F.count(F.lit(1)).alias("n_rows"))
    # Each column of a set in turn is the one that the others may determine.
    roles = F.array(*[F.struct((F.col("absent") * n + y).alias("code"),
                               F.struct(*[F.when(F.lit(i != y), F.col(c)).alias(c) for i, c in enumerate(value)]).alias("x"))
                      for y in range(n)])
    filled = sum((F.col(f"role.x.{c}").isNotNull().cast("int") for c in value), F.lit(0))
    groups = (counted.select("n_rows", F.explode(roles).alias("role"))
              .where(F.col("role.code").isin(list(code)) & (filled == size))
              .groupBy("role").agg(F.max("n_rows").alias("kept"), F.sum("n_rows").alias("n_rows")))
    totals = groups.groupBy("role.code").agg(F.sum("kept").alias("kept"), F.sum("n_rows").alias("n_rows")).collect()
    return {code[r.code]: (r.n_rows - r.kept) / r.n_rows for r in totals}


def determined_columns(df: DataFrame, max_share: float = MAX_SHARE) -> dict[Dependency, float]:
    """Which columns determine which other column, with the share of rows that contradict it.

    Only the smallest sets are given: no part of one determines the column by itself. The search goes
    from single columns to larger sets, and a set is measured only if none of its parts was enough.
    """
    names, found = sorted(df.columns), {}
    level = {((x,), y) for x in names for y in names if x != y}
    while level:
        errors = dependency_errors(df, level)
        found |= {c: e for c, e in errors.items() if e <= max_share}
        failed = {c for c, e in errors.items() if e > max_share}
        size = len(next(iter(level))[0]) + 1
        level = {(x, y) for y in names for x in combinations([c for c in names if c != y], size)
                 if all((part, y) in failed for part in combinations(x, size - 1))}
    return found


def referring_columns(tables: dict[str, DataFrame], max_share: float = MAX_SHARE) -> dict[tuple[str, str, str, str], float]:
    """Columns whose values nearly all stand in a column of another table.

    Keys are (table, column, other table, other column), values the share of non-null rows whose value
    the other column lacks. Only columns of the same type are compared.
    """
    by_type = defaultdict(list)
    for table, df in tables.items():
        for column, kind in df.dtypes:
            by_type[kind].append((table, column))
    found = {}
    for columns in by_type.values():
        pairs = [(i, j) for i, (a, _) in enumerate(columns) for j, (b, _) in enumerate(columns) if a != b]
        if not pairs:
            continue
        values = None
        for i, (table, column) in enumerate(columns):
            part = tables[table].select(F.lit(i).alias("column"), F.col(column).alias("value")).where("value is not null")
            values = part if values is None else values.unionByName(part)
        held = values.groupBy("value").agg(*[F.count_if(F.col("column") == i).alias(f"n{i}") for i in range(len(columns))])
        row = held.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(columns))],
                       *[F.sum(F.when(F.col(f"n{j}") == 0, F.col(f"n{i}")).otherwise(0)).alias(f"lacks{i}_{j}") for i, j in pairs]).first()
        for i, j in pairs:
            if row[f"n{i}"] and row[f"lacks{i}_{j}"] / row[f"n{i}"] <= max_share:
                found[*columns[i], *columns[j]] = row[f"lacks{i}_{j}"] / row[f"n{i}"]
    return found
