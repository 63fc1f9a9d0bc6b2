"""Archives of hydrological years. All files are made up for the tests."""

import datetime as dt

from envcube.sources.gauge_archive import gauge_days, year_folders


def test_folders_that_meet_the_dates():
    names = ["2021", "2022_2024", "2025", "notes", "20222", "2026_x"]
    assert year_folders(names, "2021-10-31", "2021-10-31") == ["2021"]
    assert year_folders(names, "2021-11-01", "2021-12-31") == ["2022_2024"]
    assert year_folders(names, "2020-11-01", "2024-11-01") == ["2021", "2022_2024", "2025"]
    assert year_folders(names, "2027-01-01", "2027-12-31") == []


def test_days_levels_and_exact_codes(spark, tmp_path):
    lines = ['" A,1""x",2023,1,12.5,0.75,11', "B ,2023,31,,2.5,10", '"",2023,2,7,,1', "C,2023,3,,,1", "D,2023,31,1,1,2", "E,2023,30,1,1,10"]
    for folder, text in {"2022": "Z,2022,1,1,1,11", "2023_2024": "\n".join(lines), "notes": "F,2023,1,1,1,1"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "days.csv").write_text(text + "\n")
    found = gauge_days(spark, str(tmp_path), "2022-11-01", "2023-10-31")
    assert {tuple(r) for r in found.collect()} == {
        (' A,1"x', dt.date(2022, 11, 1), 12.5, 0.75),
        ("B ", dt.date(2023, 10, 31), None, 2.5),
        ("", dt.date(2023, 1, 2), 7.0, None),
        ("E", dt.date(2023, 10, 30), 1.0, 1.0),
    }
    assert [f.split("/")[-2] for f in found.inputFiles()] == ["2023_2024"]
    assert gauge_days(spark, str(tmp_path), "2030-01-01", "2030-12-31").count() == 0
