"""Reports over the employee table (``staff``).

Departments are few and skewed, so per-department statistics never rely on a window
that holds a whole department in one task: group statistics are aggregated and joined
back, rank statistics come from per-(department, salary) histograms, positions from a
range-partitioned sort that spreads a large department over many tasks, and neighbour
lookups are equi-joins on (department, position). A null department is one group and
null salaries tie with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import chain_to_top, totals_below
from tillroll.operators.ranking import (
    group_stats_on_rows,
    neighbour_value,
    ntile_from_position,
    order_statistics,
    sorted_positions,
    value_range_sum,
)
from tillroll.operators.sampling import sample_by_stratum, sample_fraction
from tillroll.sources.tables import read_table


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _with_manager(staff: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Each employee left-joined to the employee named by ``manager_id`` (``columns``: manager column -> name)."""
    mgr = staff.select(F.col("emp_id").alias("_mid"), *[F.col(c).alias(n) for c, n in columns.items()])
    return staff.join(mgr, staff["manager_id"] == mgr["_mid"], "left").drop("_mid")


def manager_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with their manager's name, null when the manager is absent or unknown."""
    s = _staff(spark, tables_dir).select("emp_id", "emp_name", "manager_id")
    return _with_manager(s, {"emp_name": "manager_name"})


MANAGER_NAMES_SQL = """
SELECT e.emp_id, e.emp_name, e.manager_id, m.emp_name AS manager_name
FROM staff e LEFT JOIN staff m ON m.emp_id = e.manager_id
"""


def same_state_as_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee and manager state compared with ordinary (three-valued) and null-safe equality."""
    s = _staff(spark, tables_dir).select("emp_id", "manager_id", "state")
    j = _with_manager(s, {"state": "manager_state"})
    return j.select(
        "emp_id",
        "state",
        "manager_state",
        (F.col("state") == F.col("manager_state")).alias("equal"),
        F.col("state").eqNullSafe(F.col("manager_state")).alias("equal_null_safe"),
    )


SAME_STATE_AS_MANAGER_SQL = """
SELECT e.emp_id, e.state, m.state AS manager_state, e.state = m.state AS equal,
       e.state IS NOT DISTINCT FROM m.state AS equal_null_safe
FROM staff e LEFT JOIN staff m ON m.emp_id = e.manager_id
"""


def salary_total_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary and head count per department as written."""
    return _staff(spark, tables_dir).groupBy("dept").agg(
        F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("employees")
    )


SALARY_TOTAL_BY_DEPT_SQL = "SELECT dept, sum(salary)::BIGINT AS total_salary, count(*) AS employees FROM staff GROUP BY dept"


def salary_rank_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position (ties by emp_id), rank with gaps and dense rank by salary descending per department."""
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    r = order_statistics(s, "dept", "salary", descending=True, nulls_last=True, tiebreak="emp_id")
    return r.select("emp_id", "dept", "salary", F.col("row_num").cast("int").alias("row_num"), "rank", "dense_rank")


SALARY_RANK_BY_DEPT_SQL = """
SELECT emp_id, dept, salary,
       CAST(row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM staff
"""


def salary_distribution_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent rank, cumulative distribution and quartile bucket by salary descending per department."""
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    r = order_statistics(s, "dept", "salary", descending=True, nulls_last=True, tiebreak="emp_id")
    return r.select(
        "emp_id",
        "dept",
        "salary",
        "percent_rank",
        "cume_dist",
        ntile_from_position("row_num", "group_size", 4).alias("ntile4"),
    )


SALARY_DISTRIBUTION_BY_DEPT_SQL = """
SELECT emp_id, dept, salary,
       percent_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS percent_rank,
       cume_dist() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS cume_dist,
       CAST(ntile(4) OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER) AS ntile4
FROM staff
"""


def salary_lag_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary one row earlier and two rows later per department (salary descending, then emp_id).

    The lead defaults to 0 past the end of the department; an existing row's null salary stays null.
    """
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    pos = sorted_positions(s, "dept", [F.col("salary").desc_nulls_last(), F.col("emp_id").asc_nulls_first()])
    pos = neighbour_value(pos, "dept", "row_num", "salary", -1, "lag_salary")
    pos = neighbour_value(pos, "dept", "row_num", "salary", 2, "lead_salary", default=0)
    return pos.select("emp_id", "dept", "salary", "lag_salary", "lead_salary")


SALARY_LAG_LEAD_SQL = """
SELECT emp_id, dept, salary,
       lag(salary) OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id) AS lag_salary,
       lead(salary, 2, 0) OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, emp_id) AS lead_salary
FROM staff
"""


def dept_stats_on_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department salary extremes, total, head count and mean age copied onto every employee."""
    s = _staff(spark, tables_dir).select("emp_id", "emp_name", "dept", "salary", "age")
    out = group_stats_on_rows(
        s,
        "dept",
        {
            "max_salary": F.max("salary"),
            "min_salary": F.min("salary"),
            "sum_salaries": F.sum("salary"),
            "employee_count": F.count("emp_name"),
            "avg_age": F.avg("age"),
        },
    )
    return out.select("emp_id", "dept", "max_salary", "min_salary", "sum_salaries", "employee_count", "avg_age")


DEPT_STATS_ON_ROWS_SQL = """
SELECT emp_id, dept, max(salary) OVER w AS max_salary, min(salary) OVER w AS min_salary,
       CAST(sum(salary) OVER w AS BIGINT) AS sum_salaries, count(emp_name) OVER w AS employee_count, avg(age) OVER w AS avg_age
FROM staff WINDOW w AS (PARTITION BY dept)
"""


def dept_age_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest age over each employee's whole department."""
    s = _staff(spark, tables_dir).select("emp_id", "dept", "age")
    return group_stats_on_rows(s, "dept", {"smallest_age": F.min("age"), "largest_age": F.max("age")})


DEPT_AGE_FIRST_LAST_SQL = """
SELECT emp_id, dept, age, min(age) OVER (PARTITION BY dept) AS smallest_age, max(age) OVER (PARTITION BY dept) AS largest_age
FROM staff
"""


def salary_unbounded_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-department salary sum, as the unbounded value frame and the unbounded row frame give it.

    Both unbounded frames cover the whole department, so both equal the department total.
    """
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    out = group_stats_on_rows(s, "dept", {"sum_salary_range": F.sum("salary")})
    return out.withColumn("sum_salary_rows", F.col("sum_salary_range"))


SALARY_UNBOUNDED_FRAMES_SQL = """
SELECT emp_id, dept, salary,
       CAST(sum(salary) OVER (PARTITION BY dept ORDER BY salary RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS BIGINT) AS sum_salary_range,
       CAST(sum(salary) OVER (PARTITION BY dept ORDER BY salary, emp_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS BIGINT) AS sum_salary_rows
FROM staff
"""


def salary_range_frame_sum(spark: SparkSession, tables_dir: str, width: int = 500) -> DataFrame:
    """Per employee, the department's salaries valued from theirs to ``width`` above, ties included."""
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    return value_range_sum(s, "dept", "salary", width, "sum_salary_range")


SALARY_RANGE_FRAME_SUM_SQL = """
SELECT emp_id, dept, salary,
       CASE WHEN salary IS NOT NULL THEN
         CAST(sum(salary) OVER (PARTITION BY dept ORDER BY salary RANGE BETWEEN CURRENT ROW AND 500 FOLLOWING) AS BIGINT) END AS sum_salary_range
FROM staff
"""


def salary_rows_frame_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee, their salary plus the next one in ascending order (nulls first, then emp_id)."""
    s = _staff(spark, tables_dir).select("emp_id", "dept", "salary")
    pos = sorted_positions(s, "dept", [F.col("salary").asc_nulls_first(), F.col("emp_id").asc_nulls_first()])
    pos = neighbour_value(pos, "dept", "row_num", "salary", 1, "_next")
    total = F.when(
        F.col("salary").isNotNull() | F.col("_next").isNotNull(),
        F.coalesce(F.col("salary"), F.lit(0)) + F.coalesce(F.col("_next"), F.lit(0)),
    )
    return pos.select("emp_id", "dept", "salary", total.alias("sum_salary_rows"))


SALARY_ROWS_FRAME_SUM_SQL = """
SELECT emp_id, dept, salary,
       CAST(sum(salary) OVER (PARTITION BY dept ORDER BY salary ASC NULLS FIRST, emp_id ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS BIGINT) AS sum_salary_rows
FROM staff
"""


def staff_sample_with_replacement(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded sample of about ``fraction`` of the employees, drawn with replacement."""
    s = _staff(spark, tables_dir).select("emp_id", "emp_name", "dept", "salary")
    return sample_fraction(s, fraction, seed, with_replacement=True)


def staff_sample_by_state(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Half of the NY, AZ and CA employees, seeded; every other state is dropped."""
    s = _staff(spark, tables_dir).select("emp_id", "state", "salary")
    return sample_by_stratum(s, "state", {"NY": 0.5, "AZ": 0.5, "CA": 0.5}, seed)


def salary_age_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-wise larger and smaller of salary and age, skipping a null argument."""
    return _staff(spark, tables_dir).selectExpr(
        "emp_id", "greatest(salary, age) AS greatest", "least(salary, age) AS least"
    )


SALARY_AGE_EXTREMES_SQL = "SELECT emp_id, greatest(salary, age) AS greatest, least(salary, age) AS least FROM staff"


def salary_skewness_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population skewness of salary per state (null state one group) and over all rows ('*ALL*').

    A rollup computes the per-state rows and the total row in one aggregation;
    ``grouping`` tells the total row apart from the null-state group.
    """
    s = _staff(spark, tables_dir).select("state", "salary").where(F.col("salary").isNotNull())
    r = s.rollup("state").agg(F.skewness(F.col("salary").cast("double")).alias("skewness"), F.grouping("state").alias("_total"))
    r = r.select(F.when(F.col("_total") == 1, F.lit("*ALL*")).otherwise(F.col("state")).alias("state"), "skewness")
    # A rollup over no rows has no total row.
    none = s.limit(1).agg(F.count(F.lit(1)).alias("n")).where("n = 0")
    return r.unionByName(none.select(F.lit("*ALL*").alias("state"), F.lit(None).cast("double").alias("skewness")))


SALARY_SKEWNESS_BY_STATE_SQL = """
WITH s AS (SELECT state, CAST(salary AS DOUBLE) AS v FROM staff WHERE salary IS NOT NULL),
g AS (SELECT CASE WHEN grouping(state) = 1 THEN '*ALL*' ELSE state END AS state,
             avg(v * v * v) - 3 * avg(v) * avg(v * v) + 2 * pow(avg(v), 3) AS m3, var_pop(v) AS m2
      FROM s GROUP BY ROLLUP (state))
SELECT state, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness FROM g
"""


def dept_collected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: every age (duplicates kept, ascending) and the distinct manager ids (ascending).

    Ages are first counted per (department, age) and manager ids deduplicated per
    department, so the shuffle carries histograms, not every employee row.
    """
    s = _staff(spark, tables_dir).select("dept", "age", "manager_id")
    ages = (
        s.where(F.col("age").isNotNull())
        .groupBy("dept", "age")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("dept")
        .agg(F.sort_array(F.collect_list(F.struct("age", "_c"))).alias("_h"))
        .select("dept", F.flatten(F.transform("_h", lambda e: F.array_repeat(e["age"], e["_c"].cast("int")))).alias("ages"))
    )
    managers = (
        s.where(F.col("manager_id").isNotNull())
        .select("dept", "manager_id")
        .distinct()
        .groupBy("dept")
        .agg(F.sort_array(F.collect_list("manager_id")).alias("manager_ids"))
    )
    depts = s.select("dept").distinct()
    ages = ages.withColumnRenamed("dept", "_ad")
    managers = managers.withColumnRenamed("dept", "_md")
    out = depts.join(ages, depts["dept"].eqNullSafe(ages["_ad"]), "left")
    out = out.join(managers, out["dept"].eqNullSafe(managers["_md"]), "left")
    return out.select(
        "dept",
        F.coalesce("ages", F.array().cast("array<bigint>")).alias("ages"),
        F.coalesce("manager_ids", F.array().cast("array<bigint>")).alias("manager_ids"),
    )


def staff_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-1 and SHA-256 hex digests of each name, and a 32-bit Murmur3 hash of (name, age)."""
    return _staff(spark, tables_dir).select(
        "emp_id",
        F.sha1(F.encode("emp_name", "UTF-8")).alias("sha1"),
        F.sha2(F.encode("emp_name", "UTF-8"), 256).alias("sha256"),
        F.hash("emp_name", "age").alias("name_age_hash"),
    )


def staff_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique increasing row id, a 'salary|age' text and the name length for every employee."""
    return _staff(spark, tables_dir).select(
        "emp_id",
        F.monotonically_increasing_id().alias("row_uid"),
        F.concat(F.col("salary").cast("string"), F.lit("|"), F.col("age").cast("string")).alias("salary_age"),
        F.length("emp_name").alias("name_len"),
    )


def staff_random_columns(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded uniform [0, 1) and standard normal columns for every employee."""
    return _staff(spark, tables_dir).select(
        "emp_id", F.rand(seed).alias("uniform"), F.randn(seed).alias("normal")
    )


def name_pattern_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags names containing 'Li' or 'li' anywhere."""
    return _staff(spark, tables_dir).select("emp_id", F.col("emp_name").rlike("[Ll]i").alias("has_li"))


NAME_PATTERN_MATCH_SQL = "SELECT emp_id, regexp_matches(emp_name, '[Ll]i') AS has_li FROM staff"


def staff_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness flags for dept, state, salary and age, and the values with defaults filled in."""
    cols = ["dept", "state", "salary", "age"]
    s = _staff(spark, tables_dir).select("emp_id", *cols)
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    flagged = s.select(
        "emp_id",
        *cols,
        (present == len(cols)).alias("complete"),
        present.cast("int").alias("present_count"),
    )
    filled = flagged.fillna({"dept": "unknown", "state": "NA"}).fillna(0, subset=["salary", "age"])
    return filled.select(
        "emp_id",
        "complete",
        "present_count",
        F.col("dept").alias("dept_f"),
        F.col("state").alias("state_f"),
        F.col("salary").alias("salary_f"),
        F.col("age").alias("age_f"),
    )


STAFF_MISSING_VALUES_SQL = """
SELECT emp_id, dept IS NOT NULL AND state IS NOT NULL AND salary IS NOT NULL AND age IS NOT NULL AS complete,
       CAST((dept IS NOT NULL)::INT + (state IS NOT NULL)::INT + (salary IS NOT NULL)::INT + (age IS NOT NULL)::INT AS INTEGER) AS present_count,
       coalesce(dept, 'unknown') AS dept_f, coalesce(state, 'NA') AS state_f, coalesce(salary, 0) AS salary_f, coalesce(age, 0) AS age_f
FROM staff
"""


def manager_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's number of steps up the reporting chain and the top manager reached (null on a cycle)."""
    return chain_to_top(_staff(spark, tables_dir), "emp_id", "manager_id")


MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE walk(emp_id, cur, depth) AS (
  SELECT emp_id, emp_id, 0 FROM staff
  UNION ALL
  SELECT w.emp_id, s.manager_id, w.depth + 1 FROM walk w JOIN staff s ON s.emp_id = w.cur
  WHERE s.manager_id IN (SELECT emp_id FROM staff) AND w.depth < (SELECT count(*) FROM staff)
), last AS (SELECT emp_id, max(depth) AS depth FROM walk GROUP BY emp_id)
SELECT l.emp_id, CASE WHEN l.depth < (SELECT count(*) FROM staff) THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN l.depth < (SELECT count(*) FROM staff) THEN w.cur END AS top_id
FROM last l JOIN walk w ON w.emp_id = l.emp_id AND w.depth = l.depth
"""


def staff_team_salary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manager's head count and salary total over everyone who reports to them, directly or through others."""
    totals = totals_below(_staff(spark, tables_dir), "emp_id", "manager_id", "salary")
    return totals.withColumnsRenamed({"members": "team_size", "total": "team_salary"})


STAFF_TEAM_SALARY_TOTALS_SQL = """
WITH RECURSIVE team(manager, emp_id) AS (
  SELECT manager_id, emp_id FROM staff WHERE manager_id IS NOT NULL
  UNION
  SELECT s.manager_id, t.emp_id FROM team t JOIN staff s ON s.emp_id = t.manager WHERE s.manager_id IS NOT NULL
)
SELECT m.emp_id, count(*) AS team_size, CAST(sum(e.salary) AS BIGINT) AS team_salary
FROM team t JOIN staff m ON m.emp_id = t.manager JOIN staff e ON e.emp_id = t.emp_id
WHERE t.manager <> t.emp_id GROUP BY m.emp_id
"""


def staff_dropna_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees kept by each missing-value rule over dept, state, salary and age.

    ``any``: rows with none missing; ``all``: rows with at least one present;
    ``thresh_3``: rows with at least three present.
    """
    cols = ["dept", "state", "salary", "age"]
    s = _staff(spark, tables_dir).select(*cols)
    kept = {
        "any": s.dropna(how="any", subset=cols),
        "all": s.dropna(how="all", subset=cols),
        "thresh_3": s.dropna(thresh=3, subset=cols),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias("rule"), "rows") for k, df in kept.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


STAFF_DROPNA_COUNTS_SQL = """
WITH p AS (SELECT (dept IS NOT NULL)::INT + (state IS NOT NULL)::INT + (salary IS NOT NULL)::INT + (age IS NOT NULL)::INT AS n FROM staff)
SELECT 'any' AS rule, count(*) FILTER (WHERE n = 4) AS rows FROM p
UNION ALL SELECT 'all', count(*) FILTER (WHERE n >= 1) FROM p
UNION ALL SELECT 'thresh_3', count(*) FILTER (WHERE n >= 3) FROM p
"""
