"""The end-to-end daily job, from delivered text files to sheets, contact list and outbox."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from gateline import defaults
from gateline.concurrency import run_concurrently
from gateline.plans.feeds.ingest import summarize_loads, load_feeds
from gateline.plans.mailing.attachments import Attachment, find_details_files
from gateline.plans.mailing.contacts import recipients, write_contact_file
from gateline.plans.mailing.outbox import OutboxError, has_recipients, write_outbox
from gateline.plans.report.publish import ReportRun, publish_report
from gateline.rules import Rules
from gateline.sinks.drafts import replacing
from gateline.sources.deliveries import Deliveries
from gateline.sources.tables import UnitFeeds


def run_daily_report(
    deliveries: Deliveries,
    output: str,
    day: date,
    rules: Rules,
    templates: DataFrame,
    run_time: time = defaults.RUN_TIME,
    report_code: str = defaults.REPORT_CODE,
    require_details: bool = True,
) -> ReportRun:
    """Build the report for ``day`` from the combined feed files of all delivery directories.

    Under ``output``, writes the typed feeds and their quarantined lines (``feeds``), their row
    counts (``feed_counts``), the run (``reports``), the contact list (``contacts.txt``) and, if a
    sheet was published, the messages (``outbox``). Each message lists the full paths of the run's
    text sheets and the delivered details files. No messages are sent. Every step is idempotent,
    overwriting or keeping its earlier output, so retrying a failed job yields one complete report.

    Raises:
        MissingFileError: A feed is missing from every directory. Raised before anything is written.
        OutboxError: There are messages to write but no template or, if ``require_details`` is set,
            no details file in any directory. The report is still published.
    """
    loads = load_feeds(deliveries, f"{output}/feeds")
    rows_by_feed = {load.feed: load.rows for load in loads}
    feeds = UnitFeeds(
        rows_by_feed["unit_status"],
        rows_by_feed["req_comps"],
        rows_by_feed["unit_checklist_summary"],
    )
    subscribers = recipients(rows_by_feed["email_addresses"], report_code)
    spark = deliveries.spark
    run_at = datetime.combine(day, run_time)

    def write_feed_counts() -> None:
        with replacing(
            spark, f"{output}/feed_counts/report_date={day}"
        ) as staging_path:
            summarize_loads(loads).write.parquet(staging_path)

    run, *_ = run_concurrently(
        spark,
        lambda: publish_report(feeds, rules, f"{output}/reports", run_at, as_text=True),
        write_feed_counts,
        lambda: write_contact_file(subscribers, output),
    )
    if run.is_published:
        details_name = deliveries.prefix + defaults.DETAILS_FILE
        details_files = find_details_files(deliveries)
        if require_details and not details_files and has_recipients(subscribers):
            raise OutboxError(
                f"Messages are due for {day}, but no folder has {details_name}."
            )
        attachments = [
            Attachment("sheet", *sheet) for sheet in run.sheet_paths().items()
        ] + details_files
        write_outbox(
            subscribers,
            templates,
            run.path,
            output,
            day,
            details_file=details_name,
            attachments=attachments,
        )
    return run
