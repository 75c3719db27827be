"""Mine message templates from the receiver's error response bodies.

Tokens are masked by frequency, not by format or length. A position, identified by its two
neighbouring tokens, is a parameter if its values rarely repeat (e.g. request IDs). Error codes
repeat, so they stay in separate templates regardless of cardinality, and a one-off failure keeps
its original text. The first pass masks words; the second masks whole quoted strings to catch
variable free text.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    length,
    lit,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    unhex,
    when,
)

from haulcast.functions.responses import REJECTED, is_accepted
from haulcast.operators.joins import join_skewed
from haulcast.operators.ledger import terminal_time
from haulcast.sources.scratch import materialize

# A position is a parameter if it has at least this many singleton values and their share of its
# occurrences exceeds this ratio. That share is the Good-Turing probability of an unseen value.
MIN_SINGLETONS = 5
SINGLETON_RATIO = 0.5

_WORD_PATTERN = r"(?U)\w++(?:[-.:]\w++)*+"
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CONTEXT_COLUMNS = ["before", "after"]


def failures(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the response code, body and `seen_at` of each rejected entry and failed attempt."""
    columns = ["response_code", "response_body"]
    rejected_entries = ledger.filter(col("delivery_status") == REJECTED)
    failed_attempts = attempts.filter(~is_accepted(col("response_code"))).distinct()
    return rejected_entries.select(
        *columns, terminal_time().alias("seen_at")
    ).unionByName(
        failed_attempts.select(*columns, col("attempted_at_utc").alias("seen_at"))
    )


def learn_templates(
    failures_df: DataFrame, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return one row per response code and template.

    `is_new` flags templates first seen within `lookback` of the latest failure.
    """
    body = col("response_body")
    templates = _merge_templates(
        failures_df.select(
            "response_code",
            regexp_replace(coalesce(body, lit("")), r"\s++", " ").alias("template"),
            lit(1).alias("occurrences"),
            col("seen_at").alias("first_seen_utc"),
            col("seen_at").alias("last_seen_utc"),
            body.alias("example"),
        )
    )
    for token_pattern in (_WORD_PATTERN, _QUOTED_PATTERN):
        templates = _merge_templates(_generalize_templates(templates, token_pattern))
    cutoff = templates.agg(F.max("last_seen_utc") - lookback).scalar()
    return templates.withColumn(
        "is_new", (col("first_seen_utc") > cutoff).eqNullSafe(True)
    )


def _merge_templates(templates: DataFrame) -> DataFrame:
    example_sort_key = when(
        col("example").isNotNull(), struct(length("example"), "example")
    )
    return materialize(
        templates.groupBy("response_code", "template").agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen_utc").alias("first_seen_utc"),
            F.max("last_seen_utc").alias("last_seen_utc"),
            min_by("example", example_sort_key).alias("example"),
        )
    )


def _generalize_templates(templates: DataFrame, token_pattern: str) -> DataFrame:
    """Replace each `token_pattern` match in a parameter position with `<*>`."""
    # gaps[n] is the text before tokens[n], so there is always one more gap than tokens.
    tokenized_df = templates.withColumns(
        {
            "template_id": unhex(md5("template")),
            "tokens": regexp_extract_all("template", lit(token_pattern), 0),
            "gaps": split("template", token_pattern),
        }
    )
    # Normalize neighbours containing a digit to '#', since they may be parameters themselves.
    neighbours = expr("transform(tokens, token -> if(token RLIKE '[0-9]', '#', token))")
    token_contexts = tokenized_df.withColumn("neighbours", neighbours).selectExpr(
        "template_id",
        "occurrences",
        """inline(transform(tokens, (value, position) -> struct(
               position,
               value,
               concat_ws('', get(neighbours, position - 1), gaps[position]) AS before,
               concat_ws('', gaps[position + 1], get(neighbours, position + 1)) AS after)))""",
    )
    num_singletons = count_if(col("uses") == 1)
    is_parameter = (num_singletons >= MIN_SINGLETONS) & (
        num_singletons > SINGLETON_RATIO * F.sum("uses")
    )
    parameter_contexts = (
        token_contexts.groupBy(*_CONTEXT_COLUMNS, "value")
        .agg(F.sum("occurrences").alias("uses"))
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(is_parameter.alias("is_parameter"))
        .filter("is_parameter")
    )
    parameter_positions = (
        join_skewed(token_contexts, parameter_contexts, _CONTEXT_COLUMNS, "left_semi")
        .groupBy("template_id")
        .agg(collect_set("position").alias("parameters"))
    )
    masked_template = expr("""array_join(transform(gaps, (gap, n) -> concat_ws('',
               gap, if(array_contains(parameters, n), '<*>', get(tokens, n)))), '')""")
    return tokenized_df.join(parameter_positions, "template_id", "left").withColumn(
        "template", masked_template
    )
