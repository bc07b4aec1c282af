"""Check deployment health with a read-only dry run of calibration and forecasting."""

import logging
from collections.abc import Callable
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from thermofleet.deployment import Deployment, job
from thermofleet.jobs.calibration import updated_logs
from thermofleet.jobs.history import History
from thermofleet.operators import calibration, dashboard, training
from thermofleet.operators.forecast import apply_correction, predict_sensors
from thermofleet.session import new_run_dir, materialize, run_concurrently
from thermofleet.sources.inputs import Inputs

logger = logging.getLogger(__name__)


@job
def check_health(deployment: Deployment, as_of: datetime) -> DataFrame:
    """Report whether each site has readings, a bias and a forecast.

    A check that fails to run (e.g. on a corrupt table) is logged and returns no rows.
    The remaining checks still run.
    """
    settings = deployment.settings

    def run_check(name: str, check: Callable[[Deployment], DataFrame]) -> DataFrame:
        try:
            return materialize(check(deployment))
        except (PySparkException, Py4JJavaError):
            logger.exception("The %s check could not run", name)
            empty_deployment = Deployment(
                Inputs(deployment.spark, {}), new_run_dir(deployment.spark)
            )
            return check(empty_deployment).limit(0)

    def check_readings(target: Deployment) -> DataFrame:
        return training.build_training_days(History(target).hourly(as_of))

    def check_bias(target: Deployment) -> DataFrame:
        return calibration.with_bias(updated_logs(target, as_of), settings)

    if (
        "readings" not in deployment.inputs
        and not deployment.table("reading_store").writes()
    ):
        logger.error("There is no reading store")
    training_days, biases = run_concurrently(
        deployment.spark,
        lambda: run_check("readings", check_readings),
        lambda: run_check("bias", check_bias),
    )
    predictions = predict_sensors(training_days, as_of, settings)
    forecasts = run_check(
        "forecast", lambda _: apply_correction(predictions, biases, settings)
    )
    return dashboard.health(
        deployment.sites(),
        training.summarise_coverage(training_days),
        biases,
        forecasts,
    )
