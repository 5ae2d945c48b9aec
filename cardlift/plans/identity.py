"""Customer identity: one person behind several ids, and several people behind one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.operators.identity import registrations_with_details, same_person
from cardlift.plans.context import Run
from cardlift.session import ensure_checkpoint_dir


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind each customer id, one row per id and person.

    ``ids_of_person`` above 1: the person's history is split over ids and can be joined by
    ``person_id``. ``persons_of_id`` above 1: the id mixes the histories of different people.
    ``persons_of_cedula`` above 1: a national id of this row is also another person's. A
    registration with neither a name nor a national id counts as a person of its own.
    """
    ensure_checkpoint_dir(spark)
    found = registrations_with_details(Run(spark, data_dir).customers).checkpoint()
    people = same_person(found).select("cliente_id", "person_id", "cedula", "rows").checkpoint()
    ids = people.groupBy("person_id").agg(F.count_distinct("cliente_id").alias("ids_of_person"))
    owners = people.groupBy("cliente_id").agg(F.count_distinct("person_id").alias("persons_of_id"))
    shared = people.where("cedula IS NOT NULL").groupBy("cedula").agg(F.count_distinct("person_id").alias("sharing"))
    return (
        people.join(shared, "cedula", "left")
        .groupBy("cliente_id", "person_id")
        .agg(F.sum("rows").alias("registrations"), F.max("sharing").alias("persons_of_cedula"))
        .join(ids, "person_id")
        .join(owners, "cliente_id")
        .select("cliente_id", "person_id", "registrations", "ids_of_person", "persons_of_id", F.coalesce("persons_of_cedula", F.lit(0)).alias("persons_of_cedula"))
    )
