"""News: parse stored search responses, deduplicate articles, plan requests, build digests.

Response bodies are parsed in the JVM with ``from_json`` against the article
schema and exploded, so parsing is a map-side projection.  Deduplication is a
grouped ``min`` over a struct led by the delivery order (fetched_at,
request_id, position), which aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import date_range, utc_wall
from panelcast.functions.replies import STRICT_JSON
from panelcast.functions.text import keyword_query, norm_symbol

BODY_SCHEMA = (
    "struct<news: array<struct<title: string, link: string, snippet: string, date: string, "
    "source: string, imageUrl: string>>>"
)
ARTICLE_FIELDS = ["title", "link", "snippet", "date", "source", "imageUrl"]
NEWS_COLUMNS = ["symbol", "scope", "title", "link", "snippet", "date", "source", "imageUrl", "ingest_seq",
                "position"]

# English month abbreviations, in calendar order, as used by absolute article dates.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_ABSOLUTE_TEXT = r"^([a-z]{3}) (\d{1,2}), (\d{4})$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"
_RELATIVE = r"^(\d+) (minute|hour|day|week|month)s? ago$"


def article_date(text: Column, fetched_at: Column) -> Column:
    """Resolve an article's date text against the response's fetch time.

    'Mon D, YYYY' and 'YYYY-MM-DD' are that day; 'N minute(s)|hour(s)|day(s)|
    week(s)|month(s) ago' is the fetch time minus N units (months by calendar,
    clamped to the month end), then its UTC date; anything else is null.
    Case and surrounding white space are ignored.
    """
    t = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(t, _ABSOLUTE_TEXT, 1))
    written = F.concat_ws("-", F.regexp_extract(t, _ABSOLUTE_TEXT, 3), month.cast("string"),
                          F.regexp_extract(t, _ABSOLUTE_TEXT, 2))
    from_text = F.when(t.rlike(_ABSOLUTE_TEXT) & (month > 0), F.try_to_date(written, "yyyy-M-d"))
    from_iso = F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))
    n = F.regexp_extract(t, _RELATIVE, 1).try_cast("int")
    unit = F.regexp_extract(t, _RELATIVE, 2)
    wall = utc_wall(fetched_at)
    ago = F.coalesce(*[F.when(unit == name, F.try_make_interval(**{f"{name}s" if name != "minute" else "mins": n}))
                       for name in ("minute", "hour", "day", "week", "month")])
    shifted = F.try_subtract(wall, ago)  # null where the count is too large for a date
    from_relative = F.when(t.rlike(_RELATIVE), F.to_date(shifted))
    return F.coalesce(from_text, from_iso, from_relative)


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per article of every successful response; failed or unparsable bodies give none."""
    ok = responses.filter(F.col("status") == 200).select(
        "request_id", norm_symbol("symbol").alias("symbol"), "scope", "fetched_at",
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{BODY_SCHEMA}>", STRICT_JSON).alias("b")) \
        .filter(F.size("b") == 1).withColumn("b", F.col("b")[0])
    exploded = ok.select("request_id", "symbol", "scope", "fetched_at",
                         F.posexplode(F.col("b.news")).alias("pos", "a"))
    return exploded.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "symbol",
        "scope",
        F.col("a.title").alias("title"),
        F.col("a.link").alias("link"),
        F.col("a.snippet").alias("snippet"),
        article_date(F.col("a.date"), F.col("fetched_at")).alias("date"),
        F.col("a.source").alias("source"),
        F.col("a.imageUrl").alias("imageUrl"),
        "fetched_at",
    )


def _first_delivery(articles: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in ["title", "link", "snippet", "date", "source", "imageUrl"] if c not in keys]
    winner = F.min(F.struct("fetched_at", "request_id", "position", *rest)).alias("w")
    out = articles.groupBy(*keys).agg(winner)
    cols = {k: F.col(k) for k in keys}
    cols.update({c: F.col(f"w.{c}") for c in rest})
    cols["ingest_seq"] = F.col("w.request_id")
    cols["position"] = F.col("w.position")
    return out.select(*[cols[c].alias(c) for c in NEWS_COLUMNS])


def dedup_news(articles: DataFrame) -> DataFrame:
    """One row per (symbol, scope, link): the first delivery by (fetched_at, request_id, position) wins."""
    candidates = articles.filter(F.col("link").isNotNull() & (F.col("link") != ""))
    return _first_delivery(candidates, ["symbol", "scope", "link"])


def one_per_day(articles: DataFrame) -> DataFrame:
    """One article per (symbol, scope, date), first delivery winning; null dates form one group."""
    candidates = articles.filter(F.col("link").isNotNull() & (F.col("link") != ""))
    return _first_delivery(candidates, ["symbol", "scope", "date"])


def merge_news(stored: DataFrame, fresh_articles: DataFrame, keys: tuple[str, ...] = ("link",)) -> DataFrame:
    """Merge newly parsed articles into a stored news table, first delivery winning per key.

    The key is (symbol, scope) plus ``keys``: ``("link",)`` keeps every
    distinct article; ``("date",)`` keeps one article per day.  Stored rows
    were delivered first, and within a load ``ingest_seq`` (the request id)
    and ``position`` give the delivery order.
    """
    key_cols = ["symbol", "scope", *keys]
    fresh = _first_delivery(fresh_articles.filter(F.col("link").isNotNull() & (F.col("link") != "")), key_cols)
    ranked = (stored.select(*NEWS_COLUMNS).withColumn("_load", F.lit(0))
              .unionByName(fresh.withColumn("_load", F.lit(1))))
    rest = [c for c in NEWS_COLUMNS if c not in key_cols and c not in ("ingest_seq", "position")]
    winner = F.min(F.struct("_load", "ingest_seq", "position", *rest)).alias("w")
    merged = ranked.groupBy(*key_cols).agg(winner)
    cols = {k: F.col(k) for k in key_cols}
    cols.update({c: F.col(f"w.{c}") for c in rest + ["ingest_seq", "position"]})
    return merged.select(*[cols[c].alias(c) for c in NEWS_COLUMNS])


def search_groups(search_terms: DataFrame) -> DataFrame:
    """(symbol, scope, query) per search-terms row with at least one keyword; copies collapse."""
    return (search_terms.filter(F.size("keywords") > 0)
            .select(norm_symbol("symbol").alias("symbol"), "scope", keyword_query("keywords").alias("query"))
            .distinct())


def resume_days(groups: DataFrame, news: DataFrame, news_start: Column) -> DataFrame:
    """Resume at the newest stored article date of (symbol, scope), else ``news_start`` minus 7 days."""
    stored = news.groupBy("symbol", "scope").agg(F.max("date").alias("last_date"))
    return groups.join(stored, ["symbol", "scope"], "left").select(
        "symbol", "scope", "query",
        F.coalesce(F.col("last_date"), F.date_sub(news_start, 7)).alias("resume"))


def week_slices(resume: DataFrame, as_of: Column) -> DataFrame:
    """Slices tiling [resume, as_of - 1]: boundaries are the resume day and each later Sunday."""
    end = F.date_sub(as_of, 1)
    first_sunday = F.next_day("resume", "Sun")
    later = F.when(first_sunday <= end, F.sequence(first_sunday, end, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))
    starts = F.when(F.col("resume") <= end, F.concat(F.array("resume"), later)).otherwise(F.array().cast("array<date>"))
    out = resume.select("symbol", "scope", "query", F.explode(starts).alias("slice_start"))
    # dayofweek: 1 = Sunday ... 7 = Saturday; a slice ends on the Saturday, or at as_of - 1.
    saturday = F.date_add("slice_start", 7 - F.dayofweek("slice_start"))
    return out.select("symbol", "scope", "query", "slice_start", F.least(saturday, end).alias("slice_end"))


def month_slices(resume: DataFrame, as_of: Column) -> DataFrame:
    """Calendar-month slices tiling [resume, as_of - 1]."""
    end = F.date_sub(as_of, 1)
    next_month = F.add_months(F.trunc("resume", "month"), 1)
    later = F.when(next_month <= end, F.sequence(next_month, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))
    starts = F.when(F.col("resume") <= end, F.concat(F.array("resume"), later)).otherwise(F.array().cast("array<date>"))
    out = resume.select("symbol", "scope", "query", F.explode(starts).alias("slice_start"))
    return out.select("symbol", "scope", "query", "slice_start", F.least(F.last_day("slice_start"), end).alias("slice_end"))


def coverage_gaps(responses: DataFrame) -> DataFrame:
    """Calendar days of each (symbol, scope) range that no successful response covered."""
    rows = responses.select(norm_symbol("symbol").alias("symbol"), "scope", "slice_start", "slice_end", "status")
    span = rows.groupBy("symbol", "scope").agg(F.min("slice_start").alias("lo"), F.max("slice_end").alias("hi"))
    calendar = span.select("symbol", "scope", F.explode(date_range("lo", "hi")).alias("date"))
    covered = (rows.filter(F.col("status") == 200)
               .select("symbol", "scope", F.explode(date_range("slice_start", "slice_end")).alias("date"))
               .distinct())
    return calendar.join(covered, ["symbol", "scope", "date"], "left_anti")


def approx_links(articles: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null links per (symbol, scope)."""
    return articles.groupBy("symbol", "scope").agg(F.approx_count_distinct("link", rsd).cast("bigint").alias("links"))


def window_digests(news: DataFrame, targets: DataFrame, days: int = 7) -> DataFrame:
    """Company and industry headline digests of [target_date - days, target_date] per target.

    ``targets`` has one row per symbol and target date.  The range join is an
    equi-join: each target is exploded to the ``days + 1`` dates it looks at, then
    joined with the articles on (symbol, date), so news that no target needs is
    never copied.  Digests are
    compact JSON arrays of {title, date, source} sorted by date then link.
    """
    wanted = targets.select("symbol", "target_date", F.explode(
        F.sequence(F.date_sub("target_date", days), F.col("target_date"))).alias("date"))
    hits = news.select("symbol", "scope", "title", "link", "date", "source").join(wanted, ["symbol", "date"])
    item = F.struct("date", "link", "title", "source")
    grouped = hits.groupBy("symbol", "target_date").agg(
        F.collect_list(F.when(F.col("scope") == "company", item)).alias("company"),
        F.collect_list(F.when(F.col("scope") == "industry", item)).alias("industry"))

    def digest(c: str) -> Column:
        entries = F.transform(F.array_sort(F.col(c)),
                              lambda e: F.struct(e["title"].alias("title"),
                                                 F.date_format(e["date"], "yyyy-MM-dd").alias("date"),
                                                 e["source"].alias("source")))
        empty = F.col(c).isNull() | (F.size(F.col(c)) == 0)
        return F.when(empty, F.lit("[]")).otherwise(F.to_json(entries, {"ignoreNullFields": "false"}))

    def count(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(F.col(c))).cast("int")

    joined = targets.select("symbol", "target_date").join(grouped, ["symbol", "target_date"], "left")
    return joined.select(
        "symbol", "target_date",
        digest("company").alias("company_digest"),
        digest("industry").alias("industry_digest"),
        count("company").alias("company_count"),
        count("industry").alias("industry_count"),
    )


def clean_epoch_news(records: DataFrame) -> DataFrame:
    """Epoch-second headlines to timestamps; drop incomplete records; keep the earliest per id."""
    complete = records.filter(F.col("headline").isNotNull() & F.col("datetime").isNotNull()).select(
        "symbol", "id", "headline", F.timestamp_seconds("datetime").alias("published_at"))
    winner = F.min(F.struct("published_at", "headline", "symbol")).alias("w")
    return complete.groupBy("id").agg(winner).select("w.symbol", "id", "w.headline", "w.published_at")


def story_key(link: Column) -> Column:
    """A link without its query and fragment, in which two providers of one story can differ."""
    return F.regexp_replace(link, r"(?s)[?#].*", "")


def combine_providers(searched: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (symbol, story) of the searched company news and a second provider's records.

    ``searched`` has one row per link, as :func:`dedup_news` gives.  Records without headline or time drop out, and the
    earliest per (symbol, id) counts.  A record without a link is a story of its own.  Title and source come from the
    first searched article if there is one; the date is the earliest that either provider gives.
    """
    found = searched.filter(F.col("scope") == "company").select(
        "symbol", story_key(F.col("link")).alias("story"), "date", F.lit(0).alias("feed"),
        F.col("ingest_seq").alias("first"), F.col("position").cast("bigint").alias("second"), "title", "source")
    complete = records.filter(F.col("headline").isNotNull() & F.col("datetime").isNotNull())
    winner = F.min(F.struct("datetime", "headline", "url", "source")).alias("w")
    fed = complete.groupBy(norm_symbol("related").alias("symbol"), "id").agg(winner).select("symbol", "id", "w.*")
    fed = fed.select(
        "symbol", F.when(F.col("url") != "", story_key(F.col("url"))).otherwise(F.concat(F.lit("id:"), "id")).alias("story"),
        F.date_from_unix_date(F.floor(F.col("datetime") / 86_400).try_cast("int")).alias("date"), F.lit(1).alias("feed"),
        F.col("datetime").alias("first"), F.col("id").alias("second"), F.col("headline").alias("title"), "source")
    both = found.unionByName(fed).groupBy("symbol", "story").agg(
        F.min("date").alias("date"), F.min(F.struct("feed", "first", "second", "title", "source")).alias("w"),
        F.max("feed").alias("fed"))
    providers = F.when(F.col("w.feed") == 1, "feed").when(F.col("fed") == 1, "both").otherwise("search")
    return both.select("symbol", "story", "date", "w.title", "w.source", providers.alias("providers"))
