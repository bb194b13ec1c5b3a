"""Statistical profiles of titles: ranks, quantiles, trends, periods and correlations.

Ranks within large groups (a year, a genre, the whole catalog) are computed
from counts per distinct value (see :func:`filmgrid.operators.rank_by_counts`),
so no task ever sorts a whole group.  Group statistics are aggregated first
and joined back; the aggregated side is small (types, years or genres).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.functions import year_of
from filmgrid.operators import rank_by_counts, top_n_per_group
from filmgrid.plans.canonical import as_catalog
from filmgrid.plans.catalog_queries import CANONICAL_CTES_DUCKDB, DEFAULT_AS_OF
from filmgrid.plans.common import distinct_genres, genre_lists, mean_std, one_title, z_score


def _rated(c) -> DataFrame:
    return one_title(c).where(F.col("rated"))


def rating_in_context(spark: SparkSession, root) -> DataFrame:
    """Each rated title's rank in its year and its genres, gap to its type's median, z-score in its year."""
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "primary_title", "release_year", "title_type_name", "rating")
    by_year = rank_by_counts(r.where(F.col("release_year").isNotNull()), ["release_year"], "rating", prefix="y_")
    g = distinct_genres(c).join(r.select("title_id", "rating"), "title_id")
    by_genre = rank_by_counts(g, ["genre_name"], "rating", prefix="g_").groupBy("title_id").agg(
        F.min("g_rank").alias("genre_rank"))
    med = r.groupBy("title_type_name").agg(F.median("rating").alias("type_median"))
    ys = mean_std(r.where(F.col("release_year").isNotNull()), ["release_year"], "rating", "y")
    out = (r.join(by_year.select("title_id", "y_rank"), "title_id", "left")
           .join(by_genre, "title_id", "left")
           .join(med, r["title_type_name"].eqNullSafe(med["title_type_name"]), "left")
           .join(ys, "release_year", "left"))
    return out.select(
        "title_id", "primary_title", "release_year", F.col("rating").alias("average_rating"),
        F.col("y_rank").cast("int").alias("year_rank"), F.col("genre_rank").cast("int"),
        (F.col("rating") - F.col("type_median")).alias("rating_vs_type_median"),
        z_score(F.col("rating"), F.col("ymean"), F.col("ystd")).alias("rating_z_score"))


def series_first_last(spark: SparkSession, root) -> DataFrame:
    """Per series: opening and closing episode with ratings, their difference, each season's best episodes."""
    c = as_catalog(spark, root)
    t = one_title(c)
    ep = c.title_episode.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull()).join(
        t.select(F.col("title_id").alias("episode_title_id"), "rating", "rated"), "episode_title_id")
    ends = ep.groupBy("series_title_id").agg(
        F.min(F.struct("season_number", "episode_number", "episode_title_id", "rating")).alias("first"),
        F.max(F.struct("season_number", "episode_number")).alias("last_key"))
    last = ep.join(ends.select("series_title_id", F.col("last_key.season_number").alias("season_number"),
                               F.col("last_key.episode_number").alias("episode_number")),
                   ["series_title_id", "season_number", "episode_number"]).groupBy("series_title_id").agg(
        F.min(F.struct("episode_title_id", "rating")).alias("last"))
    rated = ep.where(F.col("rated"))
    season_top = rated.groupBy("series_title_id", "season_number").agg(F.max("rating").alias("top"))
    peaks = rated.join(season_top, ["series_title_id", "season_number"]).where(F.col("rating") == F.col("top")) \
        .groupBy("series_title_id").agg(F.array_sort(F.collect_list("episode_title_id")).alias("peak_episodes"))
    series = t.select(F.col("title_id").alias("series_title_id"), F.col("primary_title").alias("series_title"))
    out = series.join(ends, "series_title_id").join(last, "series_title_id").join(peaks, "series_title_id", "left")
    return out.select(
        F.col("series_title_id").alias("parent_title_id"), "series_title",
        F.col("first.episode_title_id").alias("first_episode_id"),
        F.col("first.rating").alias("first_episode_rating"),
        F.col("last.episode_title_id").alias("last_episode_id"),
        F.col("last.rating").alias("last_episode_rating"),
        (F.col("last.rating") - F.col("first.rating")).alias("rating_trend"),
        F.coalesce("peak_episodes", F.array().cast("array<string>")).alias("peak_episodes"))


def _mode(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Most frequent non-null value per group, ties to the smaller value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = top_n_per_group(counts, keys, [F.col("_c").desc(), F.col(value).asc()], 1)
    return best.select(*keys, F.col(value).alias(alias))


def type_year_profile(spark: SparkSession, root) -> DataFrame:
    """Per type and year: count, vote-weighted rating, votes, adult share and commonest genre combination."""
    c = as_catalog(spark, root)
    t = one_title(c).where(F.col("release_year").isNotNull()).join(
        genre_lists(c).select("title_id", F.array_join("genres", ", ").alias("combo")), "title_id", "left")
    keys = ["title_type_name", "release_year"]
    g = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("title_count"),
        F.sum(F.when(F.col("rated"), F.col("rating") * F.col("votes"))).alias("wsum"),
        F.sum(F.when(F.col("rated"), F.col("votes"))).alias("vsum"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"),
        F.count_if(F.col("is_adult")).alias("adults"))
    combos = _mode(t, keys, "combo", "most_common_genre_combo")
    return g.join(combos, [g[k].eqNullSafe(combos[k]) for k in keys], "left").select(
        g["title_type_name"], g["release_year"], "title_count",
        (F.col("wsum") / F.col("vsum")).alias("weighted_avg_rating"), "total_votes",
        (F.lit(100.0) * F.col("adults") / F.col("title_count")).alias("adult_percentage"),
        "most_common_genre_combo")


def genre_pairs(spark: SparkSession, root, min_shared: int = 10) -> DataFrame:
    """Unordered genre pairs sharing enough titles, with the mean rating of those titles.

    Pairs are formed within each title's own (at most a few) genres, never
    across titles.
    """
    c = as_catalog(spark, root)
    gl = genre_lists(c).join(one_title(c).select("title_id", "rating", "rated"), "title_id")
    pairs = gl.select("title_id", "rating", "rated", F.explode(F.expr(
        "flatten(transform(sequence(1, size(genres)), i -> "
        "transform(slice(genres, i + 1, size(genres)), g -> named_struct('g1', genres[i - 1], 'g2', g))))"
    )).alias("p"))
    g = pairs.groupBy(F.col("p.g1").alias("genre_1"), F.col("p.g2").alias("genre_2")).agg(
        F.count(F.lit(1)).alias("co_occurrence_count"), F.avg(F.when(F.col("rated"), F.col("rating"))).alias("avg_rating"))
    return g.where(F.col("co_occurrence_count") >= min_shared)


def catalog_grouping_sets(spark: SparkSession, root) -> DataFrame:
    """Title statistics at six levels: all, type, year, type and year, genre, type and genre.

    Levels without genre aggregate the one-row-per-title table with a cube,
    so each title counts once; genre levels aggregate title-genre rows.
    """
    c = as_catalog(spark, root)
    t = one_title(c)
    metrics = [
        F.count(F.lit(1)).alias("title_count"),
        F.avg(F.when(F.col("rated"), F.col("rating"))).alias("avg_rating"),
        F.min(F.when(F.col("rated"), F.col("rating"))).alias("min_rating"),
        F.max(F.when(F.col("rated"), F.col("rating"))).alias("max_rating"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"),
    ]
    cube = t.cube("title_type_name", "release_year").agg(
        F.grouping_id("title_type_name", "release_year").alias("gid"), *metrics)
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "type").when(F.col("gid") == 2, "year") \
        .otherwise("type_year")
    a = cube.select(level.alias("grouping_level"), "title_type_name", "release_year",
                    F.lit(None).cast("string").alias("genre_name"), "title_count", "avg_rating", "min_rating",
                    "max_rating", "total_votes")
    tg = t.join(distinct_genres(c), "title_id")
    b = tg.cube("title_type_name", "genre_name").agg(
        F.grouping_id("title_type_name", "genre_name").alias("gid"), *metrics).where(F.col("gid").isin(0, 2))
    b = b.select(F.when(F.col("gid") == 2, "genre").otherwise("type_genre").alias("grouping_level"),
                 "title_type_name", F.lit(None).cast("int").alias("release_year"), "genre_name", "title_count",
                 "avg_rating", "min_rating", "max_rating", "total_votes")
    return a.unionByName(b)


def hundredths(rating: str) -> Column:
    """A rating, which has two decimals at most, as a whole number of hundredths."""
    return F.round(F.col(rating) * 100).cast("long")


def peer_outperformers(spark: SparkSession, root, share: float = 0.8) -> DataFrame:
    """Rated titles above the mean of other same-year titles sharing a genre, and highly voted in their genre.

    Titles sharing at least one genre with a title form a union over its
    genres; its size and rating sum come by inclusion and exclusion over the
    subsets of the title's (few) genres, from sums per (year, genre subset).
    No pair of titles is ever formed. Sums are whole hundredths, so a title that
    equals the mean of its peers isn't above it.
    """
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "primary_title", "release_year", "rating", "votes")
    gl = genre_lists(c)
    base = r.where(F.col("release_year").isNotNull()).join(gl, "title_id").withColumn("points", hundredths("rating"))
    subsets = base.select("title_id", "release_year", "points", F.explode(F.expr(
        "transform(sequence(1, cast(pow(2, size(genres)) as int) - 1), "
        "m -> filter(genres, (x, i) -> ((m >> i) & 1) = 1))")).alias("sub"))
    sums = subsets.groupBy("release_year", "sub").agg(F.count("points").alias("n"), F.sum("points").alias("s"))
    sign = F.when(F.size("sub") % 2 == 1, 1).otherwise(-1)
    union = subsets.join(sums, ["release_year", "sub"]).groupBy("title_id").agg(
        F.sum(sign * F.col("n")).alias("n"), F.sum(sign * F.col("s")).alias("s"))
    # the title itself lies in the union once
    others, points = F.col("n") - 1, F.col("s") - F.col("points")
    peers = union.join(base.select("title_id", "points"), "title_id").where((others > 0) & (F.col("points") * others > points)).select(
        "title_id", (points / (others * 100)).alias("year_avg_rating"))
    pct = rank_by_counts(r.join(gl.select("title_id", "primary_genre"), "title_id"), ["primary_genre"], "votes",
                         descending=False, prefix="v_")
    out = base.select("title_id", "primary_title", "release_year", "rating").join(peers, "title_id").join(
        pct.select("title_id", F.col("v_percent_rank").alias("percentile_in_genre")), "title_id")
    return out.where(F.col("percentile_in_genre") > share).select(
        "title_id", "primary_title", "release_year", F.col("rating").alias("average_rating"), "year_avg_rating",
        "percentile_in_genre")


def title_popularity(spark: SparkSession, root) -> DataFrame:
    """Per rated title of a known year: share of the year's top rating, titles beaten, vote rank, score."""
    c = as_catalog(spark, root)
    r = _rated(c).where(F.col("release_year").isNotNull()).select(
        "title_id", "primary_title", "release_year", "rating", "votes")
    top = r.groupBy("release_year").agg(F.max("rating").alias("top"))
    by_rating = rank_by_counts(r, ["release_year"], "rating", descending=False, prefix="ra_")
    by_votes = rank_by_counts(r, ["release_year"], "votes", descending=False, prefix="va_")
    pg = r.join(genre_lists(c).select("title_id", "primary_genre"), "title_id")
    genre_rank = rank_by_counts(pg, ["primary_genre"], "votes", prefix="g_").select("title_id", "g_rank")
    out = (by_rating.select("title_id", "primary_title", "release_year", "rating", "ra_rank", "ra_percent_rank")
           .join(by_votes.select("title_id", "va_percent_rank"), "title_id")
           .join(top, "release_year").join(genre_rank, "title_id", "left"))
    return out.select(
        "title_id", "primary_title", "release_year",
        (F.lit(100.0) * F.col("rating") / F.col("top")).alias("rating_percent_of_max"),
        (F.col("ra_rank") - 1).cast("long").alias("titles_beaten_in_year"),
        F.col("g_rank").cast("int").alias("vote_rank_in_genre"),
        ((F.col("ra_percent_rank") + F.col("va_percent_rank")) / 2).alias("popularity_score"))


def _period(year_col: str = "release_year"):
    start = (F.floor(F.col(year_col) / 5) * 5).cast("int")
    return F.concat(start.cast("string"), F.lit("-"), (start + 4).cast("string"))


def golden_ages(spark: SparkSession, root) -> DataFrame:
    """Five-year periods per type, golden when every rated year in them beats the type's mean."""
    c = as_catalog(spark, root)
    t = one_title(c).where(F.col("release_year").isNotNull()).withColumn("time_period", _period())
    # Means are compared as products of whole numbers: equal ones must not differ by rounding.
    points = t.where(F.col("rated")).withColumn("points", hundredths("rating").cast("decimal(19,0)"))
    type_mean = points.groupBy("title_type_name").agg(F.sum("points").alias("ts"), F.count("points").cast("decimal(19,0)").alias("tn"))
    years = points.groupBy("title_type_name", "time_period", "release_year").agg(
        F.sum("points").alias("ys"), F.count("points").cast("decimal(19,0)").alias("yn"))
    gold = years.join(type_mean, "title_type_name").groupBy("title_type_name", "time_period").agg(
        F.bool_and(F.col("ys").cast("decimal(19,0)") * F.col("tn") > F.col("ts").cast("decimal(19,0)") * F.col("yn")).alias("is_golden_age"))
    g = t.groupBy("time_period", "title_type_name").agg(
        F.count(F.lit(1)).alias("release_count"), F.avg(F.when(F.col("rated"), F.col("rating"))).alias("avg_rating"),
        F.avg("duration_minutes").alias("avg_duration"))
    keys = ["time_period", "title_type_name"]
    return g.join(gold, [g[k].eqNullSafe(gold[k]) for k in keys], "left").select(
        g["time_period"], g["title_type_name"], "release_count", "avg_rating", "avg_duration",
        F.coalesce("is_golden_age", F.lit(False)).alias("is_golden_age"))


def decade_cohorts(spark: SparkSession, root) -> DataFrame:
    """Per release decade: titles, mean rating, top genre, mean duration and adult share."""
    c = as_catalog(spark, root)
    t = one_title(c).where(F.col("release_year").isNotNull()).withColumn(
        "decade", (F.floor(F.col("release_year") / 10) * 10).cast("int"))
    g = t.groupBy("decade").agg(
        F.count(F.lit(1)).alias("title_count"), F.avg(F.when(F.col("rated"), F.col("rating"))).alias("avg_rating"),
        F.avg("duration_minutes").alias("avg_duration"), F.count_if(F.col("is_adult")).alias("adults"))
    top = _mode(t.select("title_id", "decade").join(distinct_genres(c), "title_id"), ["decade"], "genre_name",
                "top_genre")
    return g.join(top, "decade", "left").select(
        "decade", "title_count", "avg_rating", "top_genre", "avg_duration",
        (F.lit(100.0) * F.col("adults") / F.col("title_count")).alias("adult_percentage"))


def series_gaps(spark: SparkSession, root, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series: first and last season year, seasons, mean spacing, gaps and whether it is active."""
    c = as_catalog(spark, root)
    t = one_title(c)
    ep = c.title_episode.where(F.col("season_number").isNotNull()).join(
        t.select(F.col("title_id").alias("episode_title_id"), "release_year"), "episode_title_id", "left")
    seasons = ep.groupBy("series_title_id", "season_number").agg(F.min("release_year").alias("sy")).where(
        F.col("sy").isNotNull())
    w = Window.partitionBy("series_title_id").orderBy("season_number")
    seasons = seasons.withColumn("dy", F.col("sy") - F.lag("sy").over(w)).withColumn(
        "dn", F.col("season_number") - F.lag("season_number").over(w))
    g = seasons.groupBy("series_title_id").agg(
        F.min("sy").alias("first_season_year"), F.max("sy").alias("last_season_year"),
        F.count(F.lit(1)).alias("total_seasons"), F.avg("dy").alias("avg_years_between_seasons"),
        F.coalesce(F.bool_or((F.col("dn") > 1) | (F.col("dy") > 2)), F.lit(False)).alias("has_gaps"))
    series = t.select(F.col("title_id").alias("series_title_id"), F.col("primary_title").alias("series_title"))
    return g.join(series, "series_title_id").select(
        F.col("series_title_id").alias("parent_title_id"), "series_title", "first_season_year",
        "last_season_year", "total_seasons", F.col("avg_years_between_seasons").cast("double"), "has_gaps",
        (F.col("last_season_year") >= year_of(as_of) - 2).alias("is_active"))


def genre_cycles(spark: SparkSession, root) -> DataFrame:
    """Per genre and five-year period: releases, mean rating and the direction of change."""
    c = as_catalog(spark, root)
    t = one_title(c).where(F.col("release_year").isNotNull()).withColumn("time_period", _period()).withColumn(
        "pstart", (F.floor(F.col("release_year") / 5) * 5).cast("int"))
    g = t.join(distinct_genres(c), "title_id").groupBy("time_period", "pstart", "genre_name").agg(
        F.count(F.lit(1)).alias("release_count"), F.avg(F.when(F.col("rated"), F.col("rating"))).alias("avg_rating"))
    w = Window.partitionBy("genre_name").orderBy("pstart").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("avg_rating", ignorenulls=True).over(w)
    return g.select("time_period", "genre_name", "release_count", "avg_rating",
                    F.signum(F.col("avg_rating") - prev).cast("int").alias("trend_direction"))


def rating_quantiles(spark: SparkSession, root) -> DataFrame:
    """Per type: exact rating quantiles and IQR, with each rated title's z-score and percent rank."""
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "title_type_name", "rating")
    q = r.groupBy("title_type_name").agg(
        F.percentile("rating", [0.5, 0.25, 0.75, 0.9]).alias("q"), F.avg("rating").alias("m"),
        F.stddev_samp("rating").alias("sd"))
    ranked = rank_by_counts(r, ["title_type_name"], "rating", descending=False)
    out = ranked.join(q, ranked["title_type_name"].eqNullSafe(q["title_type_name"]))
    return out.select(
        ranked["title_type_name"], F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p25_rating"),
        F.col("q")[2].alias("p75_rating"), F.col("q")[3].alias("p90_rating"),
        (F.col("q")[2] - F.col("q")[1]).alias("iqr"), "title_id",
        z_score(F.col("rating"), F.col("m"), F.col("sd")).alias("rating_z_score"),
        F.col("percent_rank").alias("percentile_rank"))


def statistical_outliers(spark: SparkSession, root) -> DataFrame:
    """Long-form z-scores and outlier flags for title ratings and votes, career lengths and genre means."""
    c = as_catalog(spark, root)
    r = _rated(c)
    pops = [
        r.select(F.lit("title").alias("entity_type"), F.col("title_id").alias("entity_id"),
                 F.col("primary_title").alias("entity_name"), F.lit("rating").alias("metric"),
                 F.col("rating").alias("value")),
        r.select(F.lit("title").alias("entity_type"), F.col("title_id").alias("entity_id"),
                 F.col("primary_title").alias("entity_name"), F.lit("votes").alias("metric"),
                 F.col("votes").cast("double").alias("value")),
    ]
    years = c.title_person_role.select("title_id", "person_id").join(
        one_title(c).where(F.col("release_year").isNotNull()).select("title_id", "release_year"), "title_id")
    careers = years.groupBy("person_id").agg((F.max("release_year") - F.min("release_year")).alias("v")).join(
        c.person.groupBy("person_id").agg(F.min("name").alias("name")), "person_id")
    pops.append(careers.select(F.lit("person").alias("entity_type"), F.col("person_id").alias("entity_id"),
                               F.col("name").alias("entity_name"), F.lit("career_length").alias("metric"),
                               F.col("v").cast("double").alias("value")))
    gm = r.join(c.title_genre.select("title_id", "genre_id").distinct(), "title_id").groupBy("genre_id").agg(
        F.avg("rating").alias("v")).join(c.genre.select("genre_id", "genre_name"), "genre_id")
    pops.append(gm.select(F.lit("genre").alias("entity_type"), F.col("genre_id").alias("entity_id"),
                          F.col("genre_name").alias("entity_name"), F.lit("mean_rating").alias("metric"),
                          F.col("v").alias("value")))
    allp = pops[0]
    for p in pops[1:]:
        allp = allp.unionByName(p)
    stats = allp.groupBy("entity_type", "metric").agg(F.avg("value").alias("mean"),
                                                     F.stddev_samp("value").alias("std_dev"))
    out = allp.join(stats, ["entity_type", "metric"]).withColumn(
        "z_score", z_score(F.col("value"), F.col("mean"), F.col("std_dev")))
    return out.select("entity_type", "entity_id", "entity_name", "metric", "value", "mean", "std_dev", "z_score",
                      F.coalesce(F.abs("z_score") > 2, F.lit(False)).alias("is_outlier"))


def title_rankings(spark: SparkSession, root) -> DataFrame:
    """Global rank and dense rank by rating, rank by votes and by rating x ln(votes), best genre rank."""
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "primary_title", "rating", "votes").withColumn(
        "combined", F.col("rating") * F.log(F.col("votes")))
    a = rank_by_counts(r, [], "rating", prefix="r_")
    a = rank_by_counts(a, [], "votes", prefix="v_")
    a = rank_by_counts(a, [], "combined", prefix="c_")
    g = rank_by_counts(distinct_genres(c).join(r.select("title_id", "rating"), "title_id"), ["genre_name"],
                       "rating", prefix="g_").groupBy("title_id").agg(F.min("g_rank").alias("genre_rank"))
    return a.join(g, "title_id", "left").select(
        "title_id", "primary_title", F.col("r_rank").alias("rating_rank"),
        F.col("r_dense_rank").alias("rating_dense_rank"), F.col("v_rank").alias("vote_rank"),
        F.col("c_rank").alias("combined_score_rank"), F.col("genre_rank").cast("int"))


def genre_top_lists(spark: SparkSession, root, n: int = 5, min_votes: int = 1000) -> DataFrame:
    """Per genre: the top n titles by rating (enough votes), by votes and by rating x sqrt(votes)."""
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "primary_title", "rating", "votes").join(distinct_genres(c), "title_id")
    crit = r.select("genre_name", "title_id", "primary_title", F.explode(F.array(
        F.struct(F.lit("rating").alias("k"), F.when(F.col("votes") >= min_votes, F.col("rating")).alias("v")),
        F.struct(F.lit("votes").alias("k"), F.col("votes").cast("double").alias("v")),
        F.struct(F.lit("weighted").alias("k"), (F.col("rating") * F.sqrt("votes")).alias("v")),
    )).alias("m")).where(F.col("m.v").isNotNull()).select(
        "genre_name", F.col("m.k").alias("ranking_criteria"), "title_id", "primary_title",
        F.col("m.v").alias("metric_value"))
    best = top_n_per_group(crit, ["genre_name", "ranking_criteria"],
                           [F.col("metric_value").desc(), F.col("title_id").asc()], n, "rank")
    return best.select("genre_name", "ranking_criteria", F.col("rank").cast("int"), "title_id", "primary_title",
                       "metric_value")


def _corr(x: str, y: str):
    """Pearson correlation over pairs with both values; NULL under 2 pairs or with zero variance."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx, yy = F.when(both, F.col(x)), F.when(both, F.col(y))
    cov, sx, sy = F.covar_samp(xx, yy), F.stddev_samp(xx), F.stddev_samp(yy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))


def rating_correlations(spark: SparkSession, root) -> DataFrame:
    """Rating distribution and its correlation with duration and votes, per type, genre and year."""
    c = as_catalog(spark, root)
    r = _rated(c).select("title_id", "title_type_name", "release_year", "rating",
                         F.col("duration_minutes").cast("double").alias("dur"), F.col("votes").cast("double").alias("v"))
    dims = [
        r.select(F.lit("type").alias("comparison_dimension"), F.col("title_type_name").alias("category"), "*"),
        r.join(distinct_genres(c), "title_id").select(F.lit("genre").alias("comparison_dimension"),
                                                      F.col("genre_name").alias("category"), *r.columns),
        r.where(F.col("release_year").isNotNull()).select(
            F.lit("year").alias("comparison_dimension"), F.col("release_year").cast("string").alias("category"), "*"),
    ]
    allr = dims[0].select("comparison_dimension", "category", "rating", "dur", "v")
    for d in dims[1:]:
        allr = allr.unionByName(d.select("comparison_dimension", "category", "rating", "dur", "v"))
    return allr.groupBy("comparison_dimension", "category").agg(
        F.avg("rating").alias("avg_rating"), F.median("rating").alias("median_rating"),
        F.stddev_samp("rating").alias("std_dev_rating"),
        _corr("rating", "dur").alias("correlation_with_duration"),
        _corr("rating", "v").alias("correlation_with_votes"))


# --- reference SQL: what some reports return, as DuckDB statements over the raw tables ---

_RATED_TITLES = "WITH " + CANONICAL_CTES_DUCKDB + r""",
one AS (SELECT * FROM title QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY number_of_votes DESC NULLS LAST, average_rating DESC NULLS LAST) = 1),
points AS (SELECT *, CAST(average_rating * 100 AS BIGINT) AS points FROM one WHERE number_of_votes > 0),
genres AS (SELECT DISTINCT title_id, genre_name FROM title_genre)
"""

PEER_OUTPERFORMERS_SQL = _RATED_TITLES + r""",
pairs AS (SELECT DISTINCT a.title_id, b.title_id AS other FROM points a JOIN genres g USING (title_id)
          JOIN genres h USING (genre_name) JOIN points b ON b.title_id = h.title_id
          WHERE a.release_year = b.release_year AND a.title_id <> b.title_id),
peers AS (SELECT p.title_id, SUM(b.points) AS s, COUNT(b.points) AS n FROM pairs p JOIN points b ON b.title_id = p.other GROUP BY ALL),
ranked AS (SELECT title_id, percent_rank() OVER (PARTITION BY genre ORDER BY number_of_votes) AS share
           FROM points JOIN (SELECT title_id, MIN(genre_name) AS genre FROM genres GROUP BY ALL) USING (title_id))
SELECT title_id, primary_title, release_year, points / 100.0 AS average_rating, s / (n * 100.0) AS year_avg_rating, share AS percentile_in_genre
FROM points JOIN peers USING (title_id) JOIN ranked USING (title_id) WHERE points * n > s AND share > 0.8
"""

GOLDEN_AGES_SQL = _RATED_TITLES + r""",
types AS (SELECT title_type_name, SUM(points) AS ts, COUNT(points) AS tn FROM points WHERE release_year IS NOT NULL GROUP BY ALL),
years AS (SELECT title_type_name, release_year // 5 AS period, SUM(points) * tn > ts * COUNT(points) AS above
          FROM points JOIN types USING (title_type_name) WHERE release_year IS NOT NULL GROUP BY title_type_name, release_year, ts, tn)
SELECT title_type_name, period * 5 AS first_year, bool_and(above) AS is_golden_age FROM years GROUP BY ALL
"""
