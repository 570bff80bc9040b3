"""Runnable jobs: each takes a SparkSession and the folder holding the tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Read-only jobs return a lazy plan;
jobs that write (ingest, loads, mart refreshes, streams) write below a fresh run folder inside the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrend.functions.timefns import ntz
from snaptrend.plans import (
    audience, audit, boards, comparisons, cross_platform, games, ingest as ingest_plans, listings, loads, marts, prices, quarantine,
    refresh, reports, silver, specs, tags, trends,
)
from snaptrend.schemas import LOADED, with_ingested
from snaptrend.session import run_folder
from snaptrend.sinks.writers import replace_table
from snaptrend.sources import manifest
from snaptrend.sources.tables import Tables, read_table, table_path
from snaptrend.streaming import ingest_stream, sessions

# Defaults of the scheduled runs: the clock of the incremental runs (Seoul wall time), the backfill
# day, the daily load window and load time, and the fixed full-load range.
DEFAULT_NOW = datetime(2025, 1, 12, 20, 30, 0)
DEFAULT_BACKFILL_DAY = date(2025, 1, 12)
DEFAULT_LOAD_FROM, DEFAULT_LOAD_TO = date(2025, 1, 11), date(2025, 1, 12)
DEFAULT_RUN_AT = datetime(2025, 1, 13, 0, 10, 0)
FULL_LOAD_FROM, FULL_LOAD_TO = date(2024, 12, 30), date(2025, 1, 11)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---- marts ----------------------------------------------------------------------------------------

def player_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.player_overview(t.player_counts, t.app_names)


def player_overview_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.player_overview_history(t.player_counts, t.app_names)


def popular_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.popular_games(t.player_counts, t.review_metas, t.app_names, t.app_images)


def top_rated_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.top_rated_games(t.review_metas, t.app_names, t.app_images)


def top_rated_games_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.top_rated_games(t.review_metas, t.app_names, t.app_images, match_on="app_id")


def stream_game_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stream_game_summary(_t(spark, tables_dir).live_streams)


def stream_game_summary_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stream_game_summary(_t(spark, tables_dir).live_streams, symmetric=True)


def stream_game_summary_snapshot_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stream_game_summary(_t(spark, tables_dir).live_streams, top_scope="snapshot")


def stream_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stream_overview(stream_game_summary(spark, tables_dir))


def stream_overview_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stream_overview(stream_game_summary(spark, tables_dir), latest="hour")


def video_view_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.video_view_trend(_t(spark, tables_dir).video_stats)


def video_like_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.video_like_trend(_t(spark, tables_dir).video_stats)


def video_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.video_overview(video_view_trend(spark, tables_dir))


# ---- reports ----------------------------------------------------------------------------------------

def player_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.player_growth_report(player_overview(spark, tables_dir))


def popularity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popularity_ranking(popular_games(spark, tables_dir))


def top_rated_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_report(top_rated_games(spark, tables_dir))


def top_stream_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stream_games(stream_game_summary(spark, tables_dir))


def stream_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_growth_report(stream_overview(spark, tables_dir))


def video_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_growth_report(video_overview(spark, tables_dir))


def video_view_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_view_feed(video_view_trend(spark, tables_dir))


def video_like_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_like_feed(video_like_trend(spark, tables_dir))


def stream_game_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_game_feed(stream_game_summary(spark, tables_dir))


# ---- leaderboards ---------------------------------------------------------------------------------

def platform_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.platform_board(
        player_overview(spark, tables_dir), video_overview(spark, tables_dir), stream_overview(spark, tables_dir)
    )


def most_played_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.most_played_board(popular_games(spark, tables_dir))


def top_rated_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.top_rated_board(top_rated_games(spark, tables_dir))


def most_viewed_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.most_viewed_board(video_view_trend(spark, tables_dir))


def most_liked_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.most_liked_board(video_like_trend(spark, tables_dir))


def stream_game_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.stream_game_board(stream_game_summary(spark, tables_dir))


def natural_name_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.natural_name_board(popular_games(spark, tables_dir))

def sorted_board(spark: SparkSession, tables_dir: str, board: str = "most_viewed_board", sort_by: str = "channel_title",
                 descending: bool = False) -> DataFrame:
    """A leaderboard sorted by any of its columns, as a click on the column's header does."""
    made = {"most_played_board": most_played_board, "top_rated_board": top_rated_board, "most_viewed_board": most_viewed_board,
            "most_liked_board": most_liked_board, "stream_game_board": stream_game_board}
    if board not in made:
        raise ValueError(f"no board is named {board!r}; there are {', '.join(made)}")
    return boards.sorted_board(made[board](spark, tables_dir), sort_by, descending)


# ---- raw files: silver transforms -------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_landings")


def _ingest_rows(spark: SparkSession, tables_dir: str, spec: specs.TableSpec) -> DataFrame:
    result = ingest_plans.ingest(_raw(spark, tables_dir), spec, f"{run_folder(spark, spec.name)}/silver")
    return result.rows.select(*spec.columns)


def ingest_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.PLAYER_COUNTS)


def ingest_review_metas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.REVIEW_METAS)


def ingest_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.DISCOUNTS)


def ingest_live_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.LIVE_STREAMS)


def ingest_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.TOP_CATEGORIES)


def ingest_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_rows(spark, tables_dir, specs.VIDEO_STATS)


def ingest_top_categories_snapshot_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = silver.prepare(_raw(spark, tables_dir), "twitch", "top_categories")
    return silver.top_categories(files, rank_scope="snapshot").select(*specs.TOP_CATEGORIES.columns)


def ingest_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = silver.prepare(_raw(spark, tables_dir), "youtube", "videos")
    return silver.video_details(files).drop("file_path", "modified_at", "slot_date", "slot_hour")


def ingest_player_counts_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = silver.prepare(_raw(spark, tables_dir), "steam", "players")
    return silver.player_counts(files).select(
        *specs.PLAYER_COUNTS.columns, F.col("file_path").alias("source_file"),
        F.col("modified_at").alias("source_modified_at"),
    )


def ingest_game_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store images from detail documents; the image table is replaced in full."""
    files = silver.prepare(_raw(spark, tables_dir), "steam", "details")
    path = f"{run_folder(spark, 'game_images')}/app_images"
    replace_table(silver.game_images(files).select("app_id", "header_image", "capsule_image", "capsule_imagev5",
                                                   "ingested_at", "deleted_at"), path)
    return spark.read.parquet(path)


def _catalog(spark: SparkSession, tables_dir: str, lists: bool, name: str) -> DataFrame:
    rows = silver.game_catalog(silver.catalog_files(_raw(spark, tables_dir)), lists=lists)
    path = f"{run_folder(spark, name)}/catalog"
    replace_table(rows, path)
    return spark.read.parquet(path)


def ingest_game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir, False, "game_catalog")


def ingest_game_catalog_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir, True, "game_catalog_lists")


def raw_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of all raw snapshot files; the stored quarantine table also holds each faulty record's text."""
    path = f"{run_folder(spark, 'quarantine')}/records"
    replace_table(quarantine.faulty_records(_raw(spark, tables_dir), specs.SPECS.values()), path)
    return spark.read.parquet(path).drop("record")


def store_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily store-detail files to a stored history of every app's name and images."""
    path = f"{run_folder(spark, 'store-listings')}/history"
    replace_table(listings.store_listing_history(read_table(spark, tables_dir, "listing_landings")), path)
    return spark.read.parquet(path)


def sync_game_catalog(spark: SparkSession, tables_dir: str, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The game catalogue brought up to date from a new crawl, stored anew."""
    t, path = _t(spark, tables_dir), f"{run_folder(spark, 'catalog-sync')}/catalog"
    replace_table(listings.synced_catalog(t.listing_landings, t.game_catalog, run_at), path)
    return spark.read.parquet(path)


def slot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.slot_manifest(_raw(spark, tables_dir))


def file_collected_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.file_collected_at(_raw(spark, tables_dir))


# ---- incremental runs and backfills -----------------------------------------------------------

def _done_from_table(spark: SparkSession, tables_dir: str, spec: specs.TableSpec, now: datetime):
    """Slots of the lookback window that the loaded table holds; only its newest days are read."""
    recent = F.col("collected_at") >= ntz(datetime.combine(now.date() - timedelta(days=1), time()))
    return ingest_plans.slots_of_times(read_table(spark, tables_dir, spec.name).where(recent), spec.hourly)


def pending_slots(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    spec = specs.PLAYER_COUNTS
    candidates = ingest_plans.lookback_slots(spark, now, spec.hourly)
    raw_slots = ingest_plans.raw_slot_files(_raw(spark, tables_dir), spec)
    return ingest_plans.pending_slots(candidates, raw_slots, _done_from_table(spark, tables_dir, spec, now))


def ingest_status_report(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    spec = specs.PLAYER_COUNTS
    return ingest_plans.ingest_status_report(
        _raw(spark, tables_dir), spec, f"{run_folder(spark, 'status')}/silver", now,
        done=_done_from_table(spark, tables_dir, spec, now),
    )


def _incremental(spark: SparkSession, tables_dir: str, spec: specs.TableSpec, loaded: bool,
                 now: datetime = DEFAULT_NOW, force: bool = False) -> DataFrame:
    done = _done_from_table(spark, tables_dir, spec, now) if loaded else None
    out = f"{run_folder(spark, 'incremental-' + spec.name)}/silver"
    result = ingest_plans.incremental_ingest(_raw(spark, tables_dir), spec, out, now, done=done, force=force)
    return result.rows.select(*spec.columns)


def incremental_player_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _incremental(spark, tables_dir, specs.PLAYER_COUNTS, True)


def incremental_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _incremental(spark, tables_dir, specs.REVIEW_METAS, True)


def incremental_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _incremental(spark, tables_dir, specs.LIVE_STREAMS, True)


def incremental_category_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded category table starts empty, so no slot is done yet."""
    return _incremental(spark, tables_dir, specs.TOP_CATEGORIES, False)


def incremental_video_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _incremental(spark, tables_dir, specs.VIDEO_STATS, True)


def _backfill(spark: SparkSession, tables_dir: str, spec: specs.TableSpec,
              start: date = DEFAULT_BACKFILL_DAY, end: date = DEFAULT_BACKFILL_DAY) -> DataFrame:
    out = f"{run_folder(spark, 'backfill-' + spec.name)}/silver"
    return ingest_plans.backfill(_raw(spark, tables_dir), spec, out, start, end).rows.select(*spec.columns)


def backfill_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, specs.PLAYER_COUNTS)


def backfill_review_metas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, specs.REVIEW_METAS)


def backfill_live_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, specs.LIVE_STREAMS)


def backfill_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, specs.TOP_CATEGORIES)


def backfill_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, specs.VIDEO_STATS)


# ---- loads ------------------------------------------------------------------------------------------

def _target(spark: SparkSession, tables_dir: str, spec: specs.TableSpec) -> DataFrame:
    """The loaded table; the category table is not stored yet and starts empty."""
    if spec is specs.TOP_CATEGORIES:
        return spark.createDataFrame([], with_ingested(spec.schema))
    return read_table(spark, tables_dir, spec.name)


def _load(spark: SparkSession, tables_dir: str, spec: specs.TableSpec, folder: str,
          from_date: date = DEFAULT_LOAD_FROM, to_date: date = DEFAULT_LOAD_TO, run_at: datetime = DEFAULT_RUN_AT,
          null_safe: bool = False, dedupe: bool = False, loaded_dir: str | None = None) -> loads.LoadResult:
    """Loads raw slots into a merged copy of the given table or, with ``loaded_dir``, into the lasting table there.

    A lasting table starts as the given one; later loads write only the days that change.
    """
    raw, silver_root = _raw(spark, tables_dir), f"{folder}/silver/{spec.name}"
    if loaded_dir is None:
        return loads.load_from_raw(raw, _target(spark, tables_dir, spec), spec, from_date, to_date, run_at, silver_root,
                                   f"{folder}/loaded/{spec.name}", null_safe=null_safe, dedupe=dedupe)
    path = f"{loaded_dir}/{spec.name}"
    if loads.loaded_partitions(spark, spec, path) is None:
        replace_table(loads.with_load_partition(_target(spark, tables_dir, spec)), path, [loads.PARTITION])
    batch = loads.load_batch(raw, spec, silver_root, from_date, to_date)
    return loads.load_in_place(batch, spec, path, run_at, f"{folder}/staging/{spec.name}", null_safe=null_safe, dedupe=dedupe)


def load_player_counts(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, specs.PLAYER_COUNTS, run_folder(spark, "load"), loaded_dir=loaded_dir).table


def load_review_metas(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, specs.REVIEW_METAS, run_folder(spark, "load"), loaded_dir=loaded_dir).table


def load_live_streams(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, specs.LIVE_STREAMS, run_folder(spark, "load"), loaded_dir=loaded_dir).table


def load_top_categories(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, specs.TOP_CATEGORIES, run_folder(spark, "load"), loaded_dir=loaded_dir).table


def load_videos(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, specs.VIDEO_STATS, run_folder(spark, "load"), loaded_dir=loaded_dir).table


def load_tables_full_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "full-load")
    results = {
        spec.name: _load(spark, tables_dir, spec, folder, FULL_LOAD_FROM, FULL_LOAD_TO) for spec in specs.LOADED_SPECS
    }
    return loads.load_report(results)


def merge_new_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay-safe player load: batch repeats collapse and NULL keys match NULL keys."""
    return _load(spark, tables_dir, specs.PLAYER_COUNTS, run_folder(spark, "load-replay-safe"),
                 null_safe=True, dedupe=True).table


# ---- mart refreshes -----------------------------------------------------------------------------------

def _refresh(tables: Tables, marts_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Appends the eight marts over ``tables`` to their tables in ``marts_dir``: row counts, and what was appended."""
    spark, folder = tables.spark, run_folder(tables.spark, "refresh")

    def kept(df: DataFrame, name: str) -> DataFrame:
        """Written once, as several marts need it."""
        replace_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    summary = kept(marts.stream_game_summary(tables.live_streams), "stream_game_summary")
    view_trend = kept(marts.video_view_trend(tables.video_stats), "video_view_trend")
    computed = {
        "player_overview": marts.player_overview(tables.player_counts, tables.app_names),
        "popular_games": marts.popular_games(tables.player_counts, tables.review_metas, tables.app_names, tables.app_images),
        "top_rated_games": marts.top_rated_games(tables.review_metas, tables.app_names, tables.app_images),
        "stream_game_summary": summary,
        "stream_overview": marts.stream_overview(summary),
        "video_view_trend": view_trend,
        "video_like_trend": marts.video_like_trend(tables.video_stats),
        "video_overview": marts.video_overview(view_trend),
    }
    return refresh.append_marts(spark, computed, marts_dir), computed


def refresh_marts(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Appends every mart to its table in ``marts_dir``, where history builds up; by default in a new folder."""
    return _refresh(_t(spark, tables_dir), marts_dir or run_folder(spark, "marts"))[0]


def serve_stored_mart(spark: SparkSession, tables_dir: str, mart: str = "popular_games", marts_dir: str | None = None) -> DataFrame:
    """All stored rows of a mart in ``marts_dir``, without computing it again.

    Only when nothing is stored there yet are the marts refreshed first. By default the store is a new one.
    """
    marts_dir = marts_dir or run_folder(spark, "marts")
    stored = refresh.stored_mart(spark, marts_dir, mart)
    if stored is None:
        refresh_marts(spark, tables_dir, marts_dir)
        stored = refresh.stored_mart(spark, marts_dir, mart)
    return stored


def popular_games_rerun_safe(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    path = f"{marts_dir or run_folder(spark, 'marts')}/popular_games"
    return refresh.write_mart_rerun_safe(popular_games(spark, tables_dir), path)


# ---- end to end -----------------------------------------------------------------------------------------

def raw_to_player_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = _load(spark, tables_dir, specs.PLAYER_COUNTS, run_folder(spark, "raw-to-report")).table
    overview = marts.player_overview(merged, read_table(spark, tables_dir, "app_names"))
    return reports.player_growth_report(overview)


def raw_to_stream_game_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = _load(spark, tables_dir, specs.LIVE_STREAMS, run_folder(spark, "raw-to-board")).table
    return boards.stream_game_board(marts.stream_game_summary(merged))


def raw_to_discount_changes(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None) -> DataFrame:
    merged = _load(spark, tables_dir, specs.DISCOUNTS, run_folder(spark, "raw-to-discounts"), loaded_dir=loaded_dir).table
    return trends.discount_changes(merged, read_table(spark, tables_dir, "app_names"))


def raw_to_platform_board(spark: SparkSession, tables_dir: str, loaded_dir: str | None = None,
                          marts_dir: str | None = None) -> DataFrame:
    """The whole scheduled run: loads every platform's raw files, refreshes the marts and returns the home-page lists.

    Loaded tables and marts last between runs in the two folders; by default they are in the folder of this run.
    """
    folder = run_folder(spark, "scheduled-run")
    merged = {s.name: _load(spark, tables_dir, s, folder, loaded_dir=loaded_dir).table for s in specs.LOADED_SPECS}
    if loaded_dir is not None:
        merged = {s.name: loads.newest_days(spark, s, f"{loaded_dir}/{s.name}") for s in specs.LOADED_SPECS}
    _, made = _refresh(Tables(spark, tables_dir, merged), marts_dir or f"{folder}/marts")
    return boards.platform_board(made["player_overview"], made["video_overview"], made["stream_overview"])


def overview_endpoint_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three overview marts as every past run would have filled them, and the top ten served from each."""
    t, folder = _t(spark, tables_dir), run_folder(spark, "overview-history")
    histories = {
        "steam": marts.player_overview_history(t.player_counts, t.app_names),
        "youtube": marts.video_overview_history(t.video_stats),
        "twitch": marts.stream_overview_history(t.live_streams),
    }
    for platform, history in histories.items():
        replace_table(history, f"{folder}/{platform}")
    return boards.overview_feeds({p: spark.read.schema(h.schema).parquet(f"{folder}/{p}") for p, h in histories.items()})


# ---- streams --------------------------------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str, spec: specs.TableSpec) -> DataFrame:
    """Streams the landed raw files once each into a copy of the loaded table kept in the run folder."""
    folder = run_folder(spark, "stream-" + spec.name)
    target_path = f"{folder}/loaded/{spec.name}"
    replace_table(read_table(spark, tables_dir, spec.name), target_path)
    landing = ingest_stream.read_table_stream(spark, table_path(tables_dir, "raw_landings"))
    query = ingest_stream.start_ingest_stream(
        landing, spec, target_path, f"{folder}/checkpoint",
        slot_metadata=lambda: _raw(spark, tables_dir).select("file_path", "modified_at"),
    )
    query.awaitTermination()
    return spark.read.schema(with_ingested(spec.schema)).parquet(target_path)


def stream_ingest_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream(spark, tables_dir, specs.PLAYER_COUNTS)


def stream_ingest_live_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream(spark, tables_dir, specs.LIVE_STREAMS)


def stream_ingest_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream(spark, tables_dir, specs.VIDEO_STATS)


def stream_broadcast_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of all broadcasts, made while the table's rows stream in."""
    folder = run_folder(spark, "broadcast-sessions")
    arriving = ingest_stream.read_table_stream(spark, table_path(tables_dir, "live_streams"), LOADED["live_streams"])
    sessions.start_session_stream(arriving, f"{folder}/sessions", f"{folder}/checkpoint").awaitTermination()
    return sessions.session_report(sessions.stored_sessions(spark, f"{folder}/sessions"))


# ---- trends over the loaded history ---------------------------------------------------------------

def discount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.discount_changes(t.discounts, t.app_names)


def category_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_rank_trend(_t(spark, tables_dir).top_categories)


def player_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.player_daily_trend(t.player_counts, t.app_names)


def catalog_enriched_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.catalog_enriched_popularity(t.player_counts, t.app_names, t.game_catalog)


def category_daily_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_daily_viewing(_t(spark, tables_dir).live_streams)


def channel_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.channel_view_growth(_t(spark, tables_dir).video_stats)


def player_counts_with_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prices.player_counts_with_price(t.player_counts, t.discounts)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return prices.price_history(t.discounts, t.player_counts)


def player_shift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.player_shift_alerts(_t(spark, tables_dir).player_counts)


def category_week_audience(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Weekly reach of every stream category, from summaries per category and day that last in ``summaries_dir``.

    The table's days replace those in the folder; other days there stay and count too.
    """
    path = summaries_dir or f"{run_folder(spark, 'category-days')}/summaries"
    summaries = audience.category_day_summaries(_t(spark, tables_dir).live_streams)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return audience.category_audience(spark.read.schema(summaries.schema).parquet(path))


def unified_game_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return games.unified_game_audience(t.game_links, t.player_counts, t.live_streams)


def game_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.game_network_rank(_t(spark, tables_dir).live_streams)


def video_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.video_tag_sets(_t(spark, tables_dir).video_stats)


def discount_player_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return comparisons.discount_player_lift(t.discounts, t.player_counts)


def player_viewer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return comparisons.player_viewer_comparison(t.player_counts, t.app_names, t.live_streams)


def genre_audience_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return comparisons.genre_audience_comparison(t.player_counts, t.app_names, t.live_streams, t.game_catalog)


def snapshot_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and extra polls, repeated rows and rows without a load time, per loaded table and day."""
    return audit.snapshot_gap_report({
        s.name: (read_table(spark, tables_dir, s.name), audit.HOURLY_POLLS if s.hourly else audit.DAILY_POLLS)
        for s in specs.SPECS.values()
    })


# ---- cross-platform view ------------------------------------------------------------------------

def cross_platform_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cross_platform.cross_platform_popularity(t.player_counts, t.app_names, t.live_streams, t.video_stats)
