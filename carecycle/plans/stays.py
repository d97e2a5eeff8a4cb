"""Inpatient stays and ward census, rebuilt from admission, transfer and discharge messages.

Messages arrive late and are corrected by later ones of the same number, so every
job starts from the last word on each message, whatever the order of arrival.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.functions.columns import source_key, utc_date
from carecycle.operators.versions import latest_per_key
from carecycle.sources.tables import read_table

MESSAGE_ROW = ["MessageID", "EncounterID", "PatientID", "EventType", "EventTime", "DepartmentID", "ReceivedTime",
               "datasource"]
STAY = ["EncounterID", "datasource"]
READMISSION_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def movements(messages: DataFrame) -> DataFrame:
    """Valid admissions, transfers and discharges: the last received version of each message, ``kind`` in lower case."""
    latest = latest_per_key(messages, ["MessageID", "datasource"], ["ReceivedTime"], MESSAGE_ROW)
    return (latest.withColumn("kind", F.lower(F.trim("EventType")))
            .where(F.col("EncounterID").isNotNull() & F.col("EventTime").isNotNull()
                   & F.col("kind").isin("admit", "transfer", "discharge")))


def stays_of(moves: DataFrame) -> DataFrame:
    """One row per admitted encounter (raw ID): patient, first admission, last discharge and last message."""
    admission = F.min(F.when(F.col("kind") == "admit", F.struct("EventTime", "MessageID", "PatientID")))
    discharge = F.max(F.when(F.col("kind") == "discharge", F.col("EventTime")))
    stays = moves.groupBy(*STAY).agg(admission.alias("first"), discharge.alias("left_at"),
                                     F.max("EventTime").alias("last_seen_at")).where(F.col("first").isNotNull())
    admitted = F.col("first.EventTime")
    return stays.select(*STAY, F.col("first.PatientID").alias("PatientID"), admitted.alias("admitted_at"),
                        F.when(F.col("left_at") >= admitted, F.col("left_at")).alias("discharged_at"), "last_seen_at")


def with_readmissions(stays: DataFrame) -> DataFrame:
    """``readmitted``: the patient had left another stay at most 30 days before.

    Admissions and discharges of a patient lie on one time line, where each
    admission counts the discharges of the days before it. Stays without a patient stand alone.
    """
    at_admission, at_discharge = (F.struct(F.unix_micros(c).alias("at"), F.lit(left).alias("left"))
                                  for c, left in (("admitted_at", False), ("discharged_at", True)))
    events = stays.withColumn("event", F.explode(F.array(at_admission, at_discharge))).where(F.col("event.at").isNotNull())
    nobody = F.when(F.col("PatientID").isNull(), F.col("EncounterID"))
    before = (Window.partitionBy("datasource", "PatientID", nobody).orderBy("event.at")
              .rangeBetween(-READMISSION_DAYS * _MICROS_PER_DAY, Window.currentRow))
    own = F.coalesce(F.col("discharged_at") == F.col("admitted_at"), F.lit(False)).cast("int")
    return (events.withColumn("discharges", F.count_if("event.left").over(before) - own).where(~F.col("event.left"))
            .withColumn("readmitted", F.col("PatientID").isNotNull() & (F.col("discharges") > 0))
            .drop("event", "discharges"))


def inpatient_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every hospital stay with its length in calendar days and whether it is a readmission."""
    stays = with_readmissions(stays_of(movements(read_table(spark, root, "adt_messages"))))
    nights = F.datediff(utc_date("discharged_at"), utc_date("admitted_at"))
    return stays.select(source_key("EncounterID").alias("EncounterID"), "datasource", "PatientID", "admitted_at",
                        "discharged_at", nights.alias("length_of_stay"), "readmitted")


def _census_day(at: Column) -> Column:
    """The first day whose closing midnight is not before ``at``."""
    return utc_date(at - F.expr("INTERVAL 1 MICROSECOND"))


def ward_census(moves: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Inpatients per department at the midnight that ends each day.

    A patient's time in a department adds one on its first day and takes one off after its last.
    The sums of these changes are few, however many patients there are and however
    long they stay; only they are put in order and spread over the days between.
    """
    stay = stays_of(moves).select(*STAY, "admitted_at", F.coalesce("discharged_at", "last_seen_at").alias("ends_at"))
    following = F.lead("EventTime").over(Window.partitionBy(*STAY).orderBy("EventTime", "MessageID"))
    placed = (moves.where(F.col("kind") != "discharge").withColumn("moved_at", following).join(stay, STAY)
              .select("datasource", "DepartmentID",
                      F.greatest(_census_day(F.greatest("EventTime", "admitted_at")), F.lit(first_day)).alias("from"),
                      F.least(_census_day(F.least("moved_at", "ends_at")), F.lit(last_day + timedelta(1))).alias("until"))
              .where(F.col("from") < F.col("until")))
    ward = ["datasource", "DepartmentID"]
    step = F.explode(F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("n")),
                             F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    changes = placed.select(*ward, step.alias("step")).groupBy(*ward, "step.day").agg(F.sum("step.n").alias("change"))
    by_day = Window.partitionBy(*ward).orderBy("day")
    return (changes.select(*ward, "day", F.sum("change").over(by_day).alias("patients"),
                           F.lead("day").over(by_day).alias("next"))
            .where(F.col("patients") > 0)
            .select(*ward, F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "patients"))


def daily_ward_census(spark: SparkSession, root: str, first_day: date = date(2024, 1, 1),
                      last_day: date = date(2024, 12, 31)) -> DataFrame:
    """Inpatients in every department at each midnight of a period, for bed planning."""
    return ward_census(movements(read_table(spark, root, "adt_messages")), first_day, last_day)


# ------------------------------------------------ reference SQL (DuckDB)

# The last word on each message, and the stays made of them.
STAYS_SQL = """
message AS (
  SELECT *, lower(trim(EventType, ' ')) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY MessageID, datasource ORDER BY ReceivedTime DESC NULLS LAST,
      EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EventType DESC NULLS LAST, EventTime DESC NULLS LAST,
      DepartmentID DESC NULLS LAST) AS rn
    FROM adt_messages)
  WHERE rn = 1 AND EncounterID IS NOT NULL AND EventTime IS NOT NULL
    AND lower(trim(EventType, ' ')) IN ('admit', 'transfer', 'discharge')
),
admission AS (
  SELECT * FROM message WHERE kind = 'admit'
  QUALIFY row_number() OVER (PARTITION BY EncounterID, datasource ORDER BY EventTime, MessageID) = 1
),
stay AS (
  SELECT a.EncounterID, a.datasource, a.PatientID, a.EventTime AS admitted_at,
    (SELECT max(d.EventTime) FROM message d WHERE d.kind = 'discharge' AND d.EncounterID = a.EncounterID
       AND d.datasource = a.datasource AND d.EventTime >= a.EventTime) AS discharged_at,
    (SELECT max(m.EventTime) FROM message m WHERE m.EncounterID = a.EncounterID
       AND m.datasource = a.datasource) AS last_seen_at
  FROM admission a
)"""

INPATIENT_STAYS_SQL = f"""
WITH {STAYS_SQL}
SELECT EncounterID || '-' || datasource AS EncounterID, datasource, PatientID, admitted_at, discharged_at,
  CAST(discharged_at AT TIME ZONE 'UTC' AS DATE) - CAST(admitted_at AT TIME ZONE 'UTC' AS DATE) AS length_of_stay,
  EXISTS (SELECT 1 FROM stay o WHERE o.PatientID = s.PatientID AND o.datasource = s.datasource
    AND o.EncounterID <> s.EncounterID AND o.discharged_at <= s.admitted_at
    AND epoch_us(o.discharged_at) >= epoch_us(s.admitted_at) - 30 * 86400000000) AS readmitted
FROM stay s
"""

DAILY_WARD_CENSUS_SQL = f"""
WITH {STAYS_SQL},
night AS (
  SELECT CAST(d AS DATE) AS day, (epoch_us(d) + 86400000000) AS midnight
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
),
placed AS (
  SELECT s.datasource, m.DepartmentID, n.day
  FROM stay s JOIN night n ON epoch_us(s.admitted_at) <= n.midnight
    AND epoch_us(coalesce(s.discharged_at, s.last_seen_at)) > n.midnight
  JOIN message m ON m.EncounterID = s.EncounterID AND m.datasource = s.datasource
    AND m.kind <> 'discharge' AND epoch_us(m.EventTime) <= n.midnight
  QUALIFY row_number() OVER (PARTITION BY s.EncounterID, s.datasource, n.day
    ORDER BY m.EventTime DESC, m.MessageID DESC) = 1
)
SELECT datasource, DepartmentID, day, count(*) AS patients FROM placed GROUP BY ALL
"""
