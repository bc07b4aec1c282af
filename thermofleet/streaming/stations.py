"""Streaming ingestion of the station feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.deployment import Deployment
from thermofleet.operators import observations
from thermofleet.sources import station_feed
from thermofleet.streaming.runner import UNTIL_DONE, Pace, recall, run

_VALUE_COLUMNS = ("ref_temp", "humidity", "payload_id")


def follow_station_feed(deployment: Deployment, pace: Pace = UNTIL_DONE) -> DataFrame:
    """Maintain each station's latest usable observation and its distinct observation count."""
    output_table = deployment.table("live_observations")
    state_table = deployment.table("streams/station_feed/observations")

    def process_batch(batch: DataFrame, label: str) -> None:
        station_records = station_feed.listings(station_feed.parse(batch))
        reports = station_feed.parse_reports(station_records, deployment.settings)
        new_obs = observations.find_new_reports(
            reports, recall(state_table, label, reports.select("obs_ts"))
        )
        new_obs = state_table.add(new_obs.withColumn("n_observations", F.lit(1)), label)
        prior_obs = output_table.read(before=label).join(
            new_obs, "station_id", "left_semi"
        )
        latest_obs = (
            new_obs.unionByName(prior_obs)
            .groupBy("station_id")
            .agg(
                F.max("obs_ts").alias("obs_ts"),
                *(F.max_by(name, "obs_ts").alias(name) for name in _VALUE_COLUMNS),
                F.sum("n_observations").alias("n_observations"),
            )
        )
        output_table.add(latest_obs, label)

    payloads = deployment.inputs.stream("station_payloads")
    run(deployment, "station_feed", payloads, process_batch, pace, ["payload_id"])
    return output_table.read()
