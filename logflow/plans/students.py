"""Jobs over the student and exam tables (``student``, ``exam_score``):
registered SQL functions, per-row arithmetic, keyed joins, grouped sums and
lists, and a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.sql import register_is_adult, register_name_length
from logflow.operators.keyed import join_chain, sorted_list_by_key, sorted_with_position
from logflow.plans.common import read_table


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_score")


def student_flags_report(spark: SparkSession, tables_dir: str, view: str = "students_view") -> DataFrame:
    """The function job: name length (UTF-16 units) and adult flag added
    through functions registered by name and called in SQL."""
    _students(spark, tables_dir).createOrReplaceTempView(view)
    name_len = register_name_length(spark)
    is_adult = register_is_adult(spark)
    return spark.sql(
        f"SELECT id, name, {name_len}(name) AS name_len, age, {is_adult}(age) AS is_adult FROM {view}"
    )


def adult_students_sql(spark: SparkSession, tables_dir: str, view: str = "students_view") -> DataFrame:
    """Students of 18 or more, filtered by a registered function in SQL."""
    _students(spark, tables_dir).createOrReplaceTempView(view)
    is_adult = register_is_adult(spark)
    return spark.sql(f"SELECT id, name, age FROM {view} WHERE {is_adult}(age)")


ADULT_STUDENTS_SQL_SQL = "SELECT id, name, age FROM student WHERE age >= 18"


def doubled_math_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row with its math score doubled."""
    return _scores(spark, tables_dir).select(
        "student_id", "term", "math", (F.col("math") * 2).alias("math_doubled")
    )


DOUBLED_MATH_SCORES_SQL = "SELECT student_id, term, math, math * 2 AS math_doubled FROM exam_score"


def even_math_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam rows whose math score is even."""
    return _scores(spark, tables_dir).where(F.col("math") % 2 == 0).select("student_id", "term", "math")


EVEN_MATH_SCORES_SQL = "SELECT student_id, term, math FROM exam_score WHERE math % 2 = 0"


def _scored_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    students = _students(spark, tables_dir).select("id", "class_name")
    return _scores(spark, tables_dir).join(students, F.col("student_id") == F.col("id"))


def class_math_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: sum and count of non-null math scores of its students."""
    return _scored_students(spark, tables_dir).groupBy("class_name").agg(
        F.sum("math").alias("total_math"), F.count("math").alias("n_scores")
    )


CLASS_MATH_SUMS_SQL = """
SELECT class_name, sum(math) AS total_math, count(math) AS n_scores
FROM exam_score JOIN student ON student_id = id GROUP BY class_name
"""


def class_math_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: every math score, sorted ascending, nulls first."""
    return sorted_list_by_key(_scored_students(spark, tables_dir), "class_name", "math", "math_scores")


CLASS_MATH_LISTS_SQL = """
SELECT class_name, list(math ORDER BY math ASC NULLS FIRST) AS math_scores
FROM exam_score JOIN student ON student_id = id GROUP BY class_name
"""


def scores_sorted_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exam rows sorted by math descending (then the other columns),
    numbered from 1."""
    order = [
        F.col("math").desc_nulls_last(),
        F.col("student_id").asc_nulls_last(),
        F.col("term").asc_nulls_last(),
        F.col("language").asc_nulls_last(),
        F.col("english").asc_nulls_last(),
    ]
    out = sorted_with_position(_scores(spark, tables_dir), order)
    return out.select("pos", "student_id", "term", "math", "language", "english")


SCORES_SORTED_DESC_SQL = """
SELECT row_number() OVER (ORDER BY math DESC NULLS LAST, student_id, term, language NULLS LAST,
                          english NULLS LAST) AS pos,
       student_id, term, math, language, english
FROM exam_score
"""


def exam_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row with the mean of its three scores, two decimals."""
    s = _scores(spark, tables_dir)
    total = F.col("language") + F.col("math") + F.col("english")
    return s.select(
        "student_id", "term", "language", "math", "english",
        F.round(total.cast("decimal(12,0)") / F.lit(3), 2).cast("double").alias("avg_score"),
    )


EXAM_AVERAGE_SCORES_SQL = """
SELECT student_id, term, language, math, english,
       CAST(round(CAST(language + math + english AS DECIMAL(12, 0)) / 3, 2) AS DOUBLE) AS avg_score
FROM exam_score
"""


def student_score_sex_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names joined to scores, then to sexes, on the student id."""
    students = _students(spark, tables_dir)
    names = students.select("id", "name")
    scores = _scores(spark, tables_dir).select(F.col("student_id").alias("id"), "term", "math")
    sexes = students.select("id", "sex")
    return join_chain([names, scores, sexes], "id").select("id", "name", "term", "math", "sex")


STUDENT_SCORE_SEX_JOIN_SQL = """
SELECT s.id, s.name, e.term, e.math, x.sex
FROM student s JOIN exam_score e ON s.id = e.student_id JOIN student x ON s.id = x.id
"""


def class_term_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and term: students with scores and each subject's mean."""
    joined = _scored_students(spark, tables_dir)
    return joined.groupBy("class_name", "term").agg(
        F.count_distinct("student_id").alias("n_students"),
        F.avg("language").alias("avg_language"),
        F.avg("math").alias("avg_math"),
        F.avg("english").alias("avg_english"),
    )


CLASS_TERM_AVERAGES_SQL = """
SELECT class_name, term, count(DISTINCT student_id) AS n_students, avg(language) AS avg_language,
       avg(math) AS avg_math, avg(english) AS avg_english
FROM exam_score JOIN student ON student_id = id GROUP BY class_name, term
"""


# DuckDB: the function job's columns (name length in UTF-16 code units).
STUDENT_FLAGS_REPORT_SQL = """
SELECT id, name,
  CAST(length(name) + length(regexp_replace(name, '[^\U00010000-\U0010FFFF]', '', 'g')) AS INT) AS name_len,
  age, age >= 18 AS is_adult
FROM student
"""
