"""Calibrated temperature forecasts for a fleet of sensors, on Apache Spark."""

from thermofleet.deployment import Deployment
from thermofleet.session import tune
from thermofleet.settings import Settings
from thermofleet.sources.inputs import Inputs

__all__ = ["Deployment", "Inputs", "Settings", "tune"]
