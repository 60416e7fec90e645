"""What follows a search: clicks and orders later in the same session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_WHITE = r"[ \t\n\r\x{3000}]+"


def search_term(keyword: Column) -> Column:
    """The keyword in lower case with single blanks; null if nothing is left."""
    term = F.lower(F.trim(F.regexp_replace(keyword, _WHITE, " ")))
    return F.when(term != "", term)


def search_terms(actions: DataFrame) -> DataFrame:
    """Per term: searches, sessions, and sessions with a product click or an order after their first search for it."""
    searches = (actions.select("session_id", "action_time", search_term(F.col("search_keyword")).alias("term"))
                .where("term is not null")
                .groupBy("session_id", "term")
                .agg(F.count(F.lit(1)).alias("searches"), F.min("action_time").alias("first_search")))
    # something follows a search if the session's last such row is later
    last = (actions.where("click_product_id is not null or order_product_ids is not null")
            .groupBy("session_id")
            .agg(F.max(F.when(F.col("click_product_id").isNotNull(), F.col("action_time"))).alias("last_click"),
                 F.max(F.when(F.col("order_product_ids").isNotNull(), F.col("action_time"))).alias("last_order")))
    return (searches.join(last, "session_id", "left")
            .groupBy("term")
            .agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("last_click") > F.col("first_search")).alias("click_sessions"),
                 F.count_if(F.col("last_order") > F.col("first_search")).alias("order_sessions")))
