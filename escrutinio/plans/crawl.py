"""Election crawl jobs: from landed API responses to flat election tables.

``ubigeo_responses`` holds the election date and the geography tree,
``api_responses`` the paged sheet listings and the sheet details.  Every job
reads the latest usable response per request and builds its table with
DataFrame operators, so the same code runs over one district or a country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio import sinks
from escrutinio.operators import geography as geo
from escrutinio.operators import counting, payloads, sheets, tally
from escrutinio.plans import landing
from escrutinio.session import work_location
from escrutinio.sources.responses import chosen_responses
from escrutinio.sources.tables import read_responses, read_table


def _geo(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_responses(read_table(spark, folder, "ubigeo_responses"))


def _api(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_responses(read_table(spark, folder, "api_responses"))


def _all(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_responses(read_responses(spark, folder))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_responses(spark, folder)


# ------------------------------------------------------------ responses


def recover_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and recovered JSON payload of every response of both tables."""
    return payloads.recover_payloads(_raw(spark, folder))


def flag_app_shell(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each response body is the web application's HTML shell."""
    return payloads.flag_app_shell(_raw(spark, folder))


# ------------------------------------------------------------ geography


def read_election_date(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_election_date(_geo(spark, folder))


def read_departments(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_departments(_geo(spark, folder))


def read_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_provinces(_geo(spark, folder))


def read_districts(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_districts(_geo(spark, folder))


def read_polling_places(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_polling_places(_geo(spark, folder))


def province_table(spark: SparkSession, folder: str) -> DataFrame:
    return geo.province_table(_geo(spark, folder))


def district_table(spark: SparkSession, folder: str) -> DataFrame:
    return geo.district_table(_geo(spark, folder))


def polling_place_table(spark: SparkSession, folder: str) -> DataFrame:
    return geo.polling_place_table(_geo(spark, folder))


# Department codes a crawl worker is given when none are named.
DEFAULT_DEPARTMENTS = ("010000", "020000", "050000")


def select_departments(
    spark: SparkSession, folder: str, codes: list[str] | tuple[str, ...] = DEFAULT_DEPARTMENTS
) -> DataFrame:
    """Departments whose code is in ``codes``."""
    return geo.select_departments(geo.read_departments(_geo(spark, folder)), list(codes))


def department_weights(spark: SparkSession, folder: str) -> DataFrame:
    return geo.department_weights(_geo(spark, folder))


def departments_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    return geo.departments_by_weight(geo.department_weights(_geo(spark, folder)))


def assign_departments(spark: SparkSession, folder: str, n_workers: int = 4) -> DataFrame:
    return geo.assign_departments(geo.department_weights(_geo(spark, folder)), n_workers)


# ------------------------------------------------------------ sheets


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.read_listing_pages(_api(spark, folder))


def read_sheet_details(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.read_sheet_details(_api(spark, folder))


def detail_candidates(spark: SparkSession, folder: str, descargar_detalle: bool = True) -> DataFrame:
    return sheets.detail_candidates(_api(spark, folder), descargar_detalle)


def sheet_listing(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_listing(_all(spark, folder))


def sheet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_summary(sheets.sheet_documents(_api(spark, folder)))


def sheet_votes(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_votes(sheets.sheet_documents(_api(spark, folder)))


def sheet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_timeline(sheets.sheet_documents(_api(spark, folder)))


def sheet_attachments(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_attachments(sheets.sheet_documents(_api(spark, folder)))


def listing_with_detail(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.listing_with_detail(_api(spark, folder))


def consolidate_listing(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.consolidate_listing(_all(spark, folder))


def attach_geo_context(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.attach_geo_context(_all(spark, folder))


# ------------------------------------------------------------ tallies


def _options_and_listings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    responses = _all(spark, folder)
    return sheets.vote_options(sheets.sheet_documents(responses)), sheets.listing_geography(responses)


def vote_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Total votes by department name and party from the fetched tally sheets."""
    return tally.vote_tally_from_options(*_options_and_listings(spark, folder))


def landed_vote_tally(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The same tally from the raw table at ``target``, after landing what is new in ``folder``.

    The raw table is bucketed by request: no response moves between tasks.
    """
    target = target or work_location(spark, "crudo")
    landing.land_raw(spark, _raw(spark, folder), target)
    chosen = landing.chosen_landed(spark, target)
    return tally.vote_tally_from_options(sheets.vote_options(sheets.sheet_documents(chosen)), sheets.listing_geography(chosen))


def vote_tally_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Total votes by listing district and party, with the department name."""
    return tally.vote_tally_by_district_from_options(*_options_and_listings(spark, folder))


# ------------------------------------------------------------ landing and outputs


def land_raw(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every decoded response in one raw table partitioned by endpoint
    (only responses not landed before), and read the table back."""
    target = target or work_location(spark, "crudo")
    landing.land_raw(spark, _raw(spark, folder), target)
    return landing.read_raw(spark, target)


def quarantine_responses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the failed and undecodable responses to a quarantine table and read it back."""
    target = target or work_location(spark, "cuarentena")
    landing.quarantine(_raw(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_jsonl(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the flat vote-rows table as JSON lines and read the lines back."""
    path = path or work_location(spark, "votos_jsonl")
    sinks.write_jsonl(sheets.attach_geo_context(_all(spark, folder)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def resume_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages and sheet details that still lack a usable response."""
    return sheets.pending_requests(_all(spark, folder))


def pending_detail_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listed sheets whose detail never became usable, to drive a re-fetch."""
    return sheets.pending_details(_api(spark, folder), read_table(spark, folder, "api_responses"))


def election_crawl(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build and write the eight election tables, land the raw responses,
    quarantine the failures and write the run manifest; returns the counters."""
    output = output or work_location(spark, "eleccion")
    return landing.election_crawl(spark, _raw(spark, folder), output)


# DuckDB SQL over both response tables stating what ``flag_app_shell`` returns.
APP_SHELL_FLAGS_SQL = """
WITH b AS (
  SELECT response_id, lower(substr(body, 1, 3000)) AS h
  FROM (SELECT response_id, body FROM ubigeo_responses UNION ALL SELECT response_id, body FROM api_responses)
  WHERE body IS NOT NULL)
SELECT response_id,
       contains(h, '<app-root') OR contains(h, '<!doctype html')
       OR (contains(h, '<html') AND contains(h, 'main-'))
       OR (contains(h, 'runtime') AND contains(h, 'polyfills')) AS app_shell
FROM b
"""


def party_share_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's share of the votes of its department, from the fetched sheets."""
    return tally.party_share(vote_tally(spark, folder))


def participation_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Turnout per district over the fetched tally sheets."""
    return sheets.participation_by_district(_all(spark, folder))


# ------------------------------------------------------------ runoff and counting


def _documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return sheets.sheet_documents(chosen_responses(read_table(spark, folder, name)))


def runoff_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Who leads each district's runoff, by how much, and whether that can still change."""
    return counting.runoff_calls(chosen_responses(read_table(spark, folder, "runoff_responses")))


def runoff_swing(spark: SparkSession, folder: str, election_a: int = 10, election_b: int = 11) -> DataFrame:
    """Change of each party's votes per department between two elections."""
    documents = _documents(spark, folder, "api_responses").unionByName(_documents(spark, folder, "runoff_responses"))
    return counting.election_swing(documents, election_a, election_b)


def counting_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's votes and share after every hour in which sheets were counted."""
    return counting.counting_progress(_documents(spark, folder, "api_responses"))


def sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched sheets of both elections whose figures contradict each other."""
    return counting.sheet_audit(
        {name: _documents(spark, folder, name) for name in ("api_responses", "runoff_responses")}
    )
