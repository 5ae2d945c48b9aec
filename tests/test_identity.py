"""Customer identity on hand-worked registrations and against comparing all pairs."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from cardlift.operators.identity import registrations_with_details, same_person
from cardlift.plans.identity import customer_identity_resolution
from cardlift.plans.silver import silver_snapshot
from tests.conftest import data_dir

SCHEMA = "cliente_id string, cedula string, nombre string, fecha_nacimiento date"
BORN, OTHER = date(1980, 1, 2), date(1991, 3, 4)


def _people(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.person_id, set()).add(r.cliente_id)
    return sorted(map(sorted, groups.values()))


def test_details_join_and_separate_people(spark):
    # Made-up people.
    rows = [
        ("A1", "11", "Ana Mora Ruiz", BORN), ("A2", "1-1", " RUIZ  ana móra ", None),  # same national id and name
        ("A3", "11", "Ana Mora Ruis", BORN),  # one word misspelt
        ("A4", None, "Ana Mora Ruiz", BORN),  # national id missing
        ("B1", "11", "Luis Paz Gil", OTHER),  # shares the national id only
        ("C1", "21", "Eva Sol Rey", BORN), ("C2", "22", "Eva Sol Rey", BORN),  # namesakes born on one day
        ("D1", "31", "Rosa Luz Mar", BORN), ("D1", "32", "Juan Rio Val", OTHER),  # two people under one id
        ("D2", "32", "Juan Rio Val", OTHER),
        ("E1", None, None, None), ("E2", None, " ", None), (None, "11", "Ana Mora Ruiz", BORN),
    ]
    found = same_person(registrations_with_details(spark.createDataFrame(rows, SCHEMA)))
    assert _people(found) == [["A1", "A2", "A3", "A4"], ["B1"], ["C1"], ["C2"], ["D1"], ["D1", "D2"], ["E1"], ["E2"]]
    assert same_person(registrations_with_details(spark.createDataFrame([], SCHEMA))).isEmpty()


def _alike(a, b, cedulas):
    """Whether two registrations share enough, straight from the rules."""
    same = lambda name: a[name] is not None and a[name] == b[name]
    if a.cliente_id == b.cliente_id and (same("cedula") or same("words")):
        return True
    if same("cedula") and same("words"):
        return True
    if same("cedula") and same("born") and a.words and b.words and len(a.words) == len(b.words) and 3 <= len(a.words) <= 8:
        return len(set(a.words) & set(b.words)) >= len(a.words) - 1
    return same("born") and same("words") and len(a.words) >= 3 and len(cedulas[a.born, tuple(a.words)]) <= 1


def test_people_equal_those_of_all_pairs(spark):
    found = registrations_with_details(silver_snapshot(spark, data_dir("odd"))["customers"]).checkpoint()
    rows = found.collect()
    cedulas = {}
    for r in rows:
        cedulas.setdefault((r.born, tuple(r.words or ())), set()).update({r.cedula} - {None})
    label = {r.registration: r.registration for r in rows}
    for a, b in combinations(rows, 2):
        if _alike(a, b, cedulas) and label[a.registration] != label[b.registration]:
            low, high = sorted((label[a.registration], label[b.registration]))
            label = {k: low if v == high else v for k, v in label.items()}
    assert {r.registration: r.person_id for r in same_person(found).collect()} == label


def test_every_customer_id_and_row_is_accounted_for(spark):
    customers = silver_snapshot(spark, data_dir("odd"))["customers"].where("cliente_id IS NOT NULL")
    people = customer_identity_resolution(spark, data_dir("odd")).checkpoint()
    assert people.agg(F.sum("registrations")).first()[0] == customers.count()
    assert people.select("cliente_id").distinct().count() == customers.select("cliente_id").distinct().count()
    assert people.groupBy("cliente_id", "person_id").count().where("count > 1").isEmpty()
    assert not people.where("persons_of_id > 1").isEmpty() and not people.where("persons_of_cedula > 1").isEmpty()
