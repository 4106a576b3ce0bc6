"""Defaults for the managed directory scope: domain, admin role and root org unit.

Operators and jobs take these as arguments. CLI commands and built-in queries read them from the
Spark config, so ``--conf spark.rostermend.domain=pupils.example`` applies to all of them.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

DOMAIN = "s.example"
ROLE = "Reset Student PW"
ROOT_UNIT = "/Students"

SETTINGS = {
    "domain": "spark.rostermend.domain",
    "role": "spark.rostermend.role",
    "root_unit": "spark.rostermend.rootUnit",
}


class Scope(NamedTuple):
    """The pupil domain, the managed admin role and the parent org unit of all regions."""

    domain: str
    role: str
    root_unit: str

    @classmethod
    def of(cls, spark: SparkSession) -> "Scope":
        return cls(
            spark.conf.get(SETTINGS["domain"], DOMAIN),
            spark.conf.get(SETTINGS["role"], ROLE),
            spark.conf.get(SETTINGS["root_unit"], ROOT_UNIT),
        )
