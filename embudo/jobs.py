"""One entry point per job: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the input tables as ``<name>.parquet``; batch jobs also take a
:class:`embudo.sources.Source` that names a catalog schema or a log folder. Jobs that
publish tables or keep streaming state write under ``spark.checkpoint.dir``
(see :func:`embudo.session.work_path`) unless an output path is given.
``as_of`` is the run day: always an explicit parameter, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.operators import calendar as cal
from embudo.operators import extend as ext
from embudo.operators import partitions as parts
from embudo.plans import history as hist
from embudo.plans import inputs as inp
from embudo.plans import insights as ins
from embudo.plans import leads as ld
from embudo.plans import operations as ops
from embudo.plans import outlook, reps, revisions
from embudo.plans import quality as qa
from embudo.plans import schedules as sch
from embudo.plans import scorecard as sc
from embudo.plans import worklist as wl
from embudo.plans.settings import DEFAULTS, ReportSettings
from embudo.session import ensure_checkpoints, materialise, work_path
from embudo.sources import Tables
from embudo.sources import logs as L
from embudo.streaming import jobs as stj

# Default run day of the report jobs: the last day covered by the sample data.
DEFAULT_AS_OF = dt.date(2026, 2, 28)
# Settings that a what-if run compares with the current ones unless told otherwise.
PROPOSED = ReportSettings(tier_limits=(0.5, 0.75, 1.0), weak_share=0.5, weight_leads=0.3, weight_offers=0.3,
                          weight_closings=0.4)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _shared_funnel(t: Tables, as_of: dt.date, keep_funnel: bool = True) -> tuple[DataFrame, DataFrame]:
    """(directory, funnel). The directory (a pass over all history, read by two branches) is
    computed once; so is the funnel, with its broker ratios, when the job reads it from several branches."""
    directory = materialise(sc.broker_directory(t.broker_activity))
    f = sc.daily_funnel(sc.daily_activity(t.broker_activity, directory, as_of),
                        sc.daily_leads(t.broker_leads, directory, as_of),
                        sc.daily_buyer_closings(t.buyer_closings, as_of),
                        sc.daily_agency_closings(t.agency_closings, as_of))
    return directory, materialise(sc.with_broker_ratios(f)) if keep_funnel else f


# --- scorecard stages ----------------------------------------------------------------------

def broker_directory(spark: SparkSession, root: str) -> DataFrame:
    """Current e-mail and rep per broker id, from its newest activity row."""
    return sc.broker_directory(Tables(spark, root).broker_activity)


def daily_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Logins, booked visits and offers per broker e-mail, rep and recent day."""
    t, as_of = Tables(spark, root), _as_date(as_of)
    return sc.daily_activity(t.broker_activity, sc.broker_directory(t.broker_activity), as_of)


def daily_leads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct clients per broker e-mail, rep and recent lead-creation day."""
    t, as_of = Tables(spark, root), _as_date(as_of)
    return sc.daily_leads(t.broker_leads, sc.broker_directory(t.broker_activity), as_of)


def daily_buyer_closings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyer-side closings per broker e-mail, rep and agreement day."""
    return sc.daily_buyer_closings(Tables(spark, root).buyer_closings, _as_date(as_of))


def daily_agency_closings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Agency closings per broker e-mail, rep and agreement day."""
    return sc.daily_agency_closings(Tables(spark, root).agency_closings, _as_date(as_of))


def daily_funnel(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funnel rows per activity broker-rep-day."""
    return _shared_funnel(Tables(spark, root), _as_date(as_of), keep_funnel=False)[1]


def team_averages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean logins and closings per rep and day."""
    return sc.team_averages(daily_funnel(spark, root, as_of))


def broker_conversion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funnel ratios per broker and day."""
    return sc.broker_conversion(daily_funnel(spark, root, as_of))


def team_conversion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funnel ratios per rep and day."""
    return sc.team_conversion(daily_funnel(spark, root, as_of))


def _benchmarks(spark: SparkSession, root: str, as_of) -> DataFrame:
    return sc.weighted_benchmarks(_shared_funnel(Tables(spark, root), _as_date(as_of))[1])


def weighted_benchmarks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funnel rows with broker ratios, team figures and weighted benchmarks."""
    w = _benchmarks(spark, root, as_of)
    return w.drop("cierres_buyer", "cieres_inmo")


def broker_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Individual score per funnel row."""
    return sc.broker_score(_benchmarks(spark, root, as_of)).select(
        "broker", "comercial", "date", "cierres", "puntaje_individual")


def team_best_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Best individual score per rep over all days."""
    return sc.team_best_score(sc.broker_score(_benchmarks(spark, root, as_of)))


def performance_tier(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tier of each funnel row against its team's mean closings."""
    w = _benchmarks(spark, root, as_of)
    return w.select("broker", "comercial", "date", "cierres", "promedio_cierres_comercial",
                    sc.performance_tier(F.col("cierres"), F.col("promedio_cierres_comercial")).alias("categoria"))


def funnel_diagnosis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First weak funnel stage of each row."""
    w = _benchmarks(spark, root, as_of)
    return w.select("broker", "comercial", "date", sc.funnel_diagnosis().alias("tipo_error"))


def scorecard_core(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Scored funnel rows with their ratios, benchmarks, scores, tier, diagnosis and broker id: the
    scorecard without its follow-up flags."""
    directory, f = _shared_funnel(Tables(spark, root), _as_date(as_of))
    return sc.scorecard_core(directory, f, settings)


def _scorecard_rows(spark: SparkSession, root: str, as_of, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The scorecard's 31 columns, unordered."""
    t, as_of = Tables(spark, root), _as_date(as_of)
    directory, f = _shared_funnel(t, as_of)
    return wl.with_flags(sc.scorecard_core(directory, f, settings), wl.worklist(t, as_of, settings))


def broker_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     settings: ReportSettings = DEFAULTS) -> DataFrame:
    """The flagship daily scorecard: 31 columns ordered by broker id (NULLs first) and day."""
    return _scorecard_rows(spark, root, as_of, settings).orderBy(F.col("broker_id").asc_nulls_first(),
                                                                F.col("date").asc_nulls_first())


def scorecard_flag_combinations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct combinations of the four follow-up flags in the scorecard."""
    return _scorecard_rows(spark, root, as_of).select(*wl.FLAG_COLUMNS).distinct()


def scorecard_flag_ranking(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scorecard rows ranked by how many of the first three flags are set."""
    s = _scorecard_rows(spark, root, as_of)
    check = (F.col("broker_por_gestionar") + F.col("broker_con_clientes_a_gestionar")
             + F.col("broker_con_visitas_a_gestionar"))
    return (s.select("broker_id", "broker", "comercial", "date", *wl.FLAG_COLUMNS, check.alias("check"))
            # further columns let the sort split rows with equal counts over many tasks
            .orderBy(F.col("check").desc(), "broker_id", "date", "broker"))


def scorecard_restatement(spark: SparkSession, root: str, as_of=dt.date(2026, 1, 31)) -> DataFrame:
    """Broker-day counts published on a run day that would come out differently today."""
    return revisions.restated_counts(Tables(spark, root).broker_activity, _as_date(as_of))


def scorecard_what_if(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, settings: ReportSettings = DEFAULTS,
                      new_settings: ReportSettings = PROPOSED) -> DataFrame:
    """How many scorecard rows change tier or diagnosis under new settings, and how scores move."""
    directory, f = _shared_funnel(Tables(spark, root), _as_date(as_of))
    return revisions.judged_twice(directory, f, settings, new_settings)


def closing_reconciliation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Closings on record against closings scored, per broker and day."""
    t, as_of = Tables(spark, root), _as_date(as_of)
    return inp.closing_reconciliation(t.buyer_closings, t.agency_closings, _shared_funnel(t, as_of, keep_funnel=False)[1], as_of)


def scorecard_input_check(spark: SparkSession, root: str, out: str | None = None, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Counts the source rows that the scorecard would ignore or miscount, and sets them aside in a table of their own."""
    out = out or work_path(spark, "scorecard_input_check", root)
    return inp.input_check(Tables(spark, root), out, settings)


def rep_monthly_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Monthly roll-up of the scorecard per rep for management review."""
    s = _scorecard_rows(spark, root, as_of, settings)
    flagged = F.greatest(*[F.col(c) for c in wl.FLAG_COLUMNS]) > 0
    return (s.groupBy("comercial", F.trunc("date", "month").alias("month"))
            .agg(F.count_distinct("broker").alias("brokers"),
                 *[F.sum(c).alias(c) for c in ("logueos", "clientes", "visitas", "ofertas", "cierres")],
                 sc.ratio(F.sum("ofertas"), F.sum("visitas")).alias("cvr_ofertas_visitas"),
                 F.count_if(F.col("categoria") == "Senior").alias("senior_rows"),
                 F.count_if(flagged).alias("flagged_rows")))


# --- follow-up work list ----------------------------------------------------------------------

def followups_due(spark: SparkSession, root: str) -> DataFrame:
    """Follow-ups per broker and day with a three-day sum."""
    return wl.followups_due(Tables(spark, root).broker_followups)


def followups_trailing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up days summed with the next recorded day."""
    return wl.followups_trailing_rows(Tables(spark, root).broker_followups)


def open_leads_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Open leads per broker and update day with a six-day sum."""
    return wl.open_leads_rolling(Tables(spark, root).broker_leads)


def postponed_leads_running(spark: SparkSession, root: str) -> DataFrame:
    """Postponed leads per broker and update day with a running total."""
    return wl.postponed_leads_running(Tables(spark, root).broker_leads)


def stale_leads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Old leads on broker-days holding open or postponed leads."""
    return wl.stale_leads(Tables(spark, root).broker_leads, _as_date(as_of))


def stale_lead_days(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Broker-days holding stale leads."""
    return wl.stale_lead_days(Tables(spark, root).broker_leads, _as_date(as_of))


def pending_visits(spark: SparkSession, root: str) -> DataFrame:
    """Broker-days with pending visits over a two-day sum."""
    return wl.pending_visits(Tables(spark, root).broker_visits)


def recent_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per parsed broker id and day with an eight-day sum."""
    return wl.recent_contacts(Tables(spark, root).broker_contacts)


def followups_kept(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many planned follow-ups were carried out on the day, within a week or not at all, per rep and month."""
    t = Tables(spark, root)
    return wl.followups_kept(t.broker_followups, t.broker_contacts, sc.broker_directory(t.broker_activity), _as_date(as_of))


def broker_followup_worklist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Daily work list with the four follow-up flags."""
    return wl.broker_followup_worklist(Tables(spark, root), _as_date(as_of), settings)


# --- reps and leads over time --------------------------------------------------------------------

def rep_assignment_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each rep managed each broker."""
    return reps.assignment_history(Tables(spark, root).broker_activity)


def closing_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each closing's recorded rep against the rep managing the broker when the agreement was signed."""
    t = Tables(spark, root)
    return reps.closing_attribution(t.buyer_closings, t.agency_closings, t.broker_activity)


def lead_current_state(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merges the lead states into a catalog table with one current row per client, and returns that table.
    Without ``table``, the table is named after the folder of the inputs."""
    table = table or f"lead_current_state_{work_path(spark, 'leads', root).rsplit('/', 1)[-1]}"
    return ld.merge_lead_states(Tables(spark, root).broker_leads, table)


def lead_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often and how fast client leads move from one status to the next."""
    return ld.stage_transitions(Tables(spark, root).broker_leads)


# --- job schedules and run history ------------------------------------------------------------

def _attempts(t: Tables) -> DataFrame:
    return L.attempt_facts(t.task_logs)


def _parsed_once(t: Tables) -> DataFrame:
    """The attempts, stored for jobs that read them several times: parsing the logs costs far more."""
    return materialise(_attempts(t))


def calendar_spine(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected logical days of daily and one-off jobs."""
    return sch.calendar_spine(Tables(spark, root).dag_schedules, _as_date(as_of))


def scheduled_run_times(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every firing instant of each job's schedule."""
    return sch.scheduled_run_times(Tables(spark, root).dag_schedules, _as_date(as_of))


def missing_runs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected daily runs that left no attempt log."""
    t = Tables(spark, root)
    return sch.missing_runs(sch.calendar_spine(t.dag_schedules, _as_date(as_of)), _attempts(t))


def dag_complete_prefix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days completed without a break from each job's first day."""
    t = Tables(spark, root)
    return sch.dag_complete_prefix(sch.calendar_spine(t.dag_schedules, _as_date(as_of)), _parsed_once(t))


def templated_commands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       pattern: str = "echo {ds} {file}") -> DataFrame:
    """A rendered command per logical day and parameter file."""
    t = Tables(spark, root)
    return sch.templated_commands(sch.calendar_spine(t.dag_schedules, _as_date(as_of)), t.dag_schedules, pattern)


def log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of every attempt log file."""
    return L.log_scan(Tables(spark, root).task_logs)


def log_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed log records with continuation lines folded in."""
    return L.log_records(Tables(spark, root).task_logs)


def attempt_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Task-log ingestion: writes the attempts table (and the list of rejected files: empty or
    without a header) and returns the attempts table read back. The table is rebuilt as a whole,
    so re-running gives the same table."""
    t = Tables(spark, root)
    out = out or work_path(spark, "attempt_facts", root)
    files = materialise(L.parsed_files(t.task_logs))
    sound = F.col("reason").isNull()
    files.where(sound).drop("path", "reason").write.mode("overwrite").parquet(f"{out}/attempts")
    files.where(~sound).select("path", *L.KEYS, "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.schema(L.ATTEMPTS_SCHEMA).parquet(f"{out}/attempts")


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, waits and final state per task instance."""
    return hist.retry_summary(_attempts(Tables(spark, root)))


def task_health(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and duration statistics per task."""
    return hist.task_health(_attempts(Tables(spark, root)))


def failure_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts grouped by exception class and message."""
    return hist.failure_signatures(L.log_records(Tables(spark, root).task_logs))


def upstream_audit(spark: SparkSession, root: str) -> DataFrame:
    """Upstream states at each attempt start and whether the trigger rule was met."""
    t = Tables(spark, root)
    return hist.upstream_audit(_parsed_once(t), t.dag_tasks)


def run_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of simultaneously active runs per job."""
    return hist.run_overlap(_parsed_once(Tables(spark, root)))


def job_day_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What should have run, ran, failed or was retried per job and logical day, and the last error."""
    t = Tables(spark, root)
    return ops.job_day_report(sch.calendar_spine(t.dag_schedules, _as_date(as_of)), L.attempts_with_failures(t.task_logs))


def failure_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """The failed task instances that no failure before them explains."""
    t = Tables(spark, root)
    return ops.failure_root_causes(L.attempts_with_failures(t.task_logs), t.dag_tasks)


def rerun_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every task instance that must run again after failures, in waves that respect all dependencies."""
    t = Tables(spark, root)
    return ops.rerun_plan(_attempts(t), t.dag_tasks)


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Ancestor-descendant task pairs with shortest path length."""
    return hist.lineage_closure(Tables(spark, root).dag_tasks)


def task_topo_levels(spark: SparkSession, root: str) -> DataFrame:
    """Execution level and number of descendants per task."""
    return hist.task_topo_levels(Tables(spark, root).dag_tasks)


def sensor_waits(spark: SparkSession, root: str) -> DataFrame:
    """Poll count, wait and outcome per sensor attempt."""
    return L.sensor_polls_of(L.attempt_files(Tables(spark, root).task_logs))


def file_processing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Processing passes, import failures and seconds per definition file."""
    return hist.file_processing_stats(Tables(spark, root).task_logs)


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final state of every recorded run."""
    return hist.run_outcomes(_attempts(Tables(spark, root)))


def schedule_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delay between when a scheduled run became due and its first start."""
    t = Tables(spark, root)
    return hist.schedule_lag(_attempts(t), t.dag_schedules)


def depends_on_past_audit(spark: SparkSession, root: str) -> DataFrame:
    """Depends-on-past instances started after an unsuccessful previous instance."""
    t = Tables(spark, root)
    return hist.depends_on_past_audit(_attempts(t), t.dag_tasks)


def dag_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """Longest chain of task durations through each run's task graph."""
    t = Tables(spark, root)
    return hist.dag_critical_path(_parsed_once(t), t.dag_tasks)


def log_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per job, day and level."""
    return hist.log_level_daily(L.log_records(Tables(spark, root).task_logs))


def attempt_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Attempts far from their task's typical duration."""
    return hist.attempt_duration_outliers(_parsed_once(Tables(spark, root)))


def approx_task_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of durations per task."""
    return hist.approx_task_duration_quantiles(_attempts(Tables(spark, root)))


def runs_by_branch(spark: SparkSession, root: str, cutoff=dt.date(2025, 12, 1), before: str = "before",
                   after: str = "after") -> DataFrame:
    """Each recorded run routed to one branch by a strict logical-date cutoff."""
    return hist.runs_by_branch(_attempts(Tables(spark, root)), _as_date(cutoff), before, after)


def xcom_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Last value each upstream task pushed in the same run, per downstream attempt."""
    t = Tables(spark, root)
    return hist.xcom_handoff(_attempts(t), t.dag_tasks, t.xcom_values)


def upstream_ready_runs(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-guarded runs split by whether the awaited task succeeded."""
    t = Tables(spark, root)
    return hist.upstream_ready_runs(_parsed_once(t), t.dag_tasks)


# --- activity loads, publishing, insights and extension points ---------------------------------

def activity_in_hours(spark: SparkSession, root: str, minutes=None, hours=(7,), weekdays=(1,)) -> DataFrame:
    """Broker activity whose time falls in the given minutes, hours and cron weekdays
    (0 = Sunday); by default Mondays 07:00-07:59."""
    return cal.calendar_filter(Tables(spark, root).broker_activity, "date", minutes, hours, weekdays)


def activity_daily_partitions(spark: SparkSession, root: str, from_day=None, to_day=None,
                              out: str | None = None) -> DataFrame:
    """Loads the activity of days ``from_day``..``to_day`` into a table partitioned by activity
    day, replacing exactly those days' partitions, and returns the loaded range read back.
    None means no bound; without a range, all dated activity is loaded."""
    lo, hi = (None if day is None else _as_date(day) for day in (from_day, to_day))
    out = out or work_path(spark, "activity_daily_partitions", root)
    a = Tables(spark, root).broker_activity
    rows = a.where(F.col("date").isNotNull())
    if lo is not None:
        rows = rows.where(F.col("date") >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        rows = rows.where(F.col("date") < F.date_add(F.lit(hi), 1).cast("timestamp_ntz"))
    rows = rows.withColumn("activity_day", F.to_date("date"))
    parts.overwrite_partitions(rows, out, "activity_day")
    parts.empty_partitions(rows, out, "activity_day", lo, hi)
    return parts.read_partitions(spark.read.schema(rows.schema), out, "activity_day", lo=lo, hi=hi)


def scorecard_daily_publish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None,
                            settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Scheduled daily run: computes the scorecard for ``as_of`` and publishes it partitioned by
    day, replacing exactly the days it recomputes; returns those days read back."""
    t, as_of = Tables(spark, root), _as_date(as_of)
    out = out or work_path(spark, "scorecard_daily_publish", root)
    directory, f = _shared_funnel(t, as_of)
    result = wl.with_flags(sc.scorecard_core(directory, f, settings), wl.worklist(t, as_of, settings)).withColumn(
        "as_of", F.lit(as_of))
    ensure_checkpoints(spark)
    result = result.checkpoint(eager=True)
    parts.overwrite_partitions(result, out, "date")
    table = parts.read_partitions(spark.read.schema(result.schema), out, "date", values=result)
    return table.select("broker_id", "broker", "comercial", "date", "cierres", "puntaje_individual", "categoria",
                        "tipo_error", *wl.FLAG_COLUMNS, "as_of")


def top_active_brokers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k brokers with the most recent activity rows."""
    return ins.top_active_brokers(Tables(spark, root).broker_activity, _as_date(as_of), k)


def apply_callable(spark: SparkSession, root: str, on_error: str = "column") -> DataFrame:
    """Runs the strict broker-id parser, a user row function, over the contacts."""
    contacts = Tables(spark, root).broker_contacts
    return ext.apply_callable(contacts, ext.parse_broker_id, ["broker_id"], "parsed_id", T.LongType(), on_error)


def custom_transform(spark: SparkSession, root: str, name_col: str = "b_mail", prefix: str = "Hello ") -> DataFrame:
    """The greeting step applied to the broker directory."""
    return broker_directory(spark, root).transform(ext.greeting_step(name_col, prefix))


def approx_distinct_clients_per_rep(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients per rep and month."""
    t = Tables(spark, root)
    return ins.approx_distinct_clients_per_rep(t.broker_leads, sc.broker_directory(t.broker_activity))


def broker_offer_outlook(spark: SparkSession, root: str, cutoff=dt.date(2026, 2, 1)) -> DataFrame:
    """Brokers by the risk of bringing in no offer in the four weeks from the cutoff on."""
    return outlook.offer_outlook(Tables(spark, root).broker_activity, _as_date(cutoff))


def broker_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many brokers of each starting month are still active in each later month."""
    return ins.broker_retention(Tables(spark, root).broker_activity)


def closings_regression(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Least-squares weights of the funnel stages on closings."""
    return ins.closings_regression(_shared_funnel(Tables(spark, root), _as_date(as_of))[1])


def attempt_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Failure predictions for task attempts from job, task, operator, hour and history."""
    t = Tables(spark, root)
    return ins.attempt_failure_classifier(_parsed_once(t), t.dag_tasks)


def broker_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Broker ids grouped into people through shared e-mails."""
    return ins.broker_identity_clusters(Tables(spark, root).broker_activity)


# --- streams ---------------------------------------------------------------------------------------

# Layout version of the streaming jobs' sinks and checkpoints; a new layout gets new folders
# instead of resuming from state written for another one.
STREAM_LAYOUT = "v2"

def stream_file_arrival(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lands broker activity as it arrives, exactly once across restarts; returns the landing table."""
    out = out or work_path(spark, "stream_file_arrival", root, STREAM_LAYOUT)
    return stj.file_arrival(spark, root, out)


def stream_broker_day_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continuously maintained activity counts per broker id and day."""
    out = out or work_path(spark, "stream_broker_day_counts", root, STREAM_LAYOUT)
    return stj.broker_day_counts(spark, root, out)


def stream_daily_window(spark: SparkSession, root: str, out: str | None = None, lateness: str = "2 days") -> DataFrame:
    """Per broker and day counts emitted once the day closes; later rows are dropped."""
    out = out or work_path(spark, "stream_daily_window", root, STREAM_LAYOUT)
    return stj.daily_window(spark, root, out, lateness)


def stream_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Attempt facts parsed from task log files as they arrive."""
    out = out or work_path(spark, "stream_log_ingest", root, STREAM_LAYOUT)
    facts = stj.log_ingest(spark, root, out)
    return facts.select("dag_id", "run_id", "task_id", "attempt", "operator", "start_ts", "end_ts", "state",
                        "exit_code")


def stream_failed_attempts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alert feed of failed or retried attempts with their exception."""
    out = out or work_path(spark, "stream_failed_attempts", root, STREAM_LAYOUT)
    return stj.failed_attempts(spark, root, out)


def stream_readiness_join(spark: SparkSession, root: str, out: str | None = None, max_wait: str = "2 days",
                          lookback: str = "1 day") -> DataFrame:
    """Sensor-guarded runs released by the awaited upstream success within a time bound."""
    out = out or work_path(spark, "stream_readiness_join", root, STREAM_LAYOUT)
    return stj.readiness_join(spark, root, out, max_wait, lookback)


# --- data quality ----------------------------------------------------------------------------------

def activity_late_arrivals(spark: SparkSession, root: str, late_after_days: int = 2) -> DataFrame:
    """Per activity day: rows, late rows, largest load delay and last load time."""
    return qa.activity_late_arrivals(Tables(spark, root).broker_activity, late_after_days)


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the team roster and the active brokers' current e-mails."""
    t = Tables(spark, root)
    return qa.roster_coverage(t.team_roster, sc.broker_directory(t.broker_activity))
