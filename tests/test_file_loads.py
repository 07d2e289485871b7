"""Loads from delivered files; their contents are made up."""

import datetime as dt

import pytest

from urbanlake.plans.file_loads import import_people, load_city_files

QUOTED = '"O""Neil, Zoë\n the 2nd "'


def test_people_of_every_format_look_alike(spark, tmp_path):
    header = "id,name,city,salary,date_of_birth\n"
    (tmp_path / "a.csv").write_text(header + f"1,{QUOTED},Oslo,70000,1990-02-03\n")
    (tmp_path / "b.txt").write_text(header + f"2,{QUOTED},,70000,1990-02-03\n")
    (tmp_path / "c.json").write_text('[{"id": 3, "name": "O\\"Neil, Zoë\\n the 2nd ", "city": "", "salary": 70000, "date_of_birth": "1990-02-03"}]')
    files = [str(tmp_path / f) for f in ("a.csv", "b.txt", "c.json")]
    for _ in range(2):
        rows = {r.id: tuple(r)[1:] for r in import_people(spark, files).collect()}
        person = lambda city: ('O"Neil, Zoë\n the 2nd ', city, 70000, dt.date(1990, 2, 3), "Medium")
        assert rows == {1: person("Oslo"), 2: person(None), 3: person(None)}
    with pytest.raises(ValueError, match="people.xlsx"):
        import_people(spark, [*files, "people.xlsx"])


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    (tmp_path / "d.csv").write_text("device_id,device_type,building_id,install_date,status,manufacturer\n"
                                    f"007,{QUOTED},B1,2024-01-02,,\nD2,meter,B1,soon,On,\nD3,meter,B2,,On,X\n")
    report = {r.column_name: tuple(r)[2:] for r in load_city_files(spark, {"devices": str(tmp_path / "*.csv")}).collect()}
    assert report["device_id"] == (2, 1, 2, 2, 5) and report["install_date"] == (2, 1, 1, 1, None) and report["status"] == (2, 1, 1, 1, 2)
    assert spark.table("landing.devices").where("device_id = '007'").first().device_type == 'O"Neil, Zoë\n the 2nd '
    bad = spark.table("landing.devices_rejected").first()
    assert (bad.source_file, bad.line_no, bad.reason) == ("d.csv", 2, "install_date is not date")
