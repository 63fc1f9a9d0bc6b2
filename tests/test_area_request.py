"""The area request's shared readings scan leaves every source's result unchanged."""

import os

from envcube.plans import area
from envcube.plans import catalog as cat
from envcube.plans import request as rq
from envcube.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_staged_readings_give_the_same_per_source_results(spark, data_dir, tmp_path):
    # The odd folder holds nulls, repeated rows and repeated keys.
    for folder in ("sf0.001", "odd"):
        t = Tables(spark, os.path.join(data_dir, folder))
        req = rq.AREA.with_(box=area.request_box(spark, t.countries, rq.AREA))
        kept = [r.source for r in cat.prune_sources(t.catalog, req).select("source").collect()]
        assert len([s for s in kept if s in area.READING_SOURCES]) >= 2
        direct, status = area.per_source_results(t, req, kept)
        staged_tables = area.stage_readings(t, req, kept, str(tmp_path / folder))
        staged, staged_status = area.per_source_results(staged_tables, req, kept)
        assert status == staged_status
        assert _rows(direct) == _rows(staged)
