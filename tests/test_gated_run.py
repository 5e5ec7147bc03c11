"""Tests for the pre-export validation gate and for resuming an interrupted run."""

from datetime import date
from pathlib import Path

import pytest

from funnelrank.config import SettingsError
from funnelrank.plans.exports import gated
from tests.builders import hit, session, write_tables


def shop(data_dir: Path, buyer: int) -> str:
    """Write sessions for 20 visitors whose add-to-cart counts rise with ID; ``buyer`` buys in the holdout window."""
    browsing_sessions = [
        session(f"{n:02d}", 1, [hit("0")] + [hit("3")] * (n // 2), timeonsite=n)
        for n in range(20)
    ]
    purchase_session = session(f"{buyer:02d}", 2, day=date(2017, 4, 25), transactions=1)
    return write_tables(data_dir, web_sessions=[*browsing_sessions, purchase_session])


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_failed_validation_gate_skips_export(spark, tmp_path, out):
    summary = gated.gated_activation_run(
        spark, shop(tmp_path, buyer=0), output=out.root
    ).first()
    assert summary == (21, 1, 20, 2, 0, 2, 1, False, 0, 0)
    assert all(map(out.holds, ("baseline_kpis", "lead_scores", "holdout_validation")))
    assert not Path(out.path("conversions")).exists()


def test_interrupted_run_resumes_from_failed_step(spark, tmp_path, out, monkeypatch):
    data = shop(tmp_path, buyer=19)

    def fail_mid_write(*_):
        # Simulate a partial write that leaves a corrupt file and no success marker.
        Path(out.path("holdout_validation")).mkdir()
        Path(out.path("holdout_validation/part-0.parquet")).write_text("half")
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is gone"):
        patch.setattr(gated, "holdout_deciles", fail_mid_write)
        gated.gated_activation_run(spark, data, output=out.root)
    score_files = list_data_files(out.path("lead_scores"))

    expected = (21, 1, 20, 2, 1, 2, 0, True, 3, 0)
    assert gated.gated_activation_run(spark, data, output=out.root).first() == expected
    assert list_data_files(out.path("lead_scores")) == score_files

    output_files = list_data_files(out.root)
    assert gated.gated_activation_run(spark, data, output=out.root).first() == expected
    assert list_data_files(out.root) == output_files
    with pytest.raises(SettingsError, match="other settings"):
        gated.gated_activation_run(spark, data, min_lift=5, output=out.root)
