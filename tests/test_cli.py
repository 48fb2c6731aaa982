"""End-to-end CLI tests, from raw news to final equity, on synthetic single-symbol files with vendor headers."""

import numpy as np
import pandas as pd
import pytest

from tickertone.cli import main
from tickertone.jobs.scoring import evaluate_file
from tickertone.models.store import load_model
from tickertone.schemas import FEATURES, MissingColumnsError


def run(job, *flags, **paths):
    main(
        [
            job,
            *flags,
            *[f"--{name.replace('_', '-')}={path}" for name, path in paths.items()],
        ]
    )


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv"))).sort_values("trade_date")


def test_end_to_end_pipeline_for_single_symbol(spark, odd_dir, tmp_path, capsys):
    rng = np.random.default_rng(0)
    dates = pd.bdate_range("2020-01-01", periods=120)
    closes = 100 + rng.normal(size=121).cumsum()
    labels = (np.diff(closes) > 0).astype(int)
    predictive_headlines = np.where(labels, 'b"Gain, at last"', "b'A loss'")
    headlines = {
        f"Top{slot}": predictive_headlines if slot < 9 else "NA"
        for slot in range(1, 26)
    }
    bars = {
        "Open": closes[:-1],
        "High": closes[:-1] + 1,
        "Low": closes[:-1] - 1,
        "Close": closes[:-1],
        "Volume": 7,
    }
    news, prices, features, model, scored, curves = (
        tmp_path / name
        for name in ("news.csv", "prices.csv", "features", "model", "scored", "curves")
    )
    pd.DataFrame({"Date": dates, "Label": labels, **headlines})[::-1].to_csv(
        news, index=False
    )
    pd.DataFrame({"Date": dates, **bars, "Adj Close": 0}).to_csv(prices, index=False)

    weights = f"{odd_dir}/token_weights.parquet"
    run(
        "run",
        "--symbol=INDEX",
        news=news,
        prices=prices,
        token_weights=weights,
        features=features,
        model=model,
    )
    assert len(read_csv_folder(features)) == 120 - 19
    saved_model = load_model(spark, str(model))
    assert (saved_model.features, len(saved_model.trees)) == (FEATURES, 100)
    assert (
        len(pd.concat(map(pd.read_csv, (model / "validation_report").glob("*.csv"))))
        == 20
    )

    run("evaluate", model=model, features=features)
    assert "predicted_up" in capsys.readouterr().out
    assert evaluate_file(spark, str(model), str(features)).first().accuracy == 1

    run("score", model=model, features=features, output=scored)
    run("backtest", "--keys", predictions=scored, curves=curves)
    gross_returns = closes[20:-1] / closes[19:-2]
    last_row = read_csv_folder(curves).iloc[-1]
    assert (last_row.bh_cum, last_row.strat_cum) == pytest.approx(
        (gross_returns.prod(), gross_returns.clip(min=1).prod())
    )


def test_scoring_requires_features_but_not_label(spark, odd_dir, tmp_path):
    paths = {
        "model": f"{odd_dir}/saved_trees.parquet",
        "features": tmp_path / "features.csv",
    }
    features_pdf = pd.DataFrame([dict.fromkeys(FEATURES, 0.5)]).assign(
        trade_date="2023-01-02", note="kept"
    )
    features_pdf.to_csv(paths["features"], index=False)
    run("score", output=tmp_path / "scored", **paths)
    assert set(read_csv_folder(tmp_path / "scored")) == {
        *features_pdf,
        "pred_prob",
        "pred_label",
    }
    with pytest.raises(MissingColumnsError, match="label"):
        run("evaluate", **paths)

    features_pdf.drop(columns="rsi_14").to_csv(paths["features"], index=False)
    with pytest.raises(MissingColumnsError, match="rsi_14"):
        run("score", output=tmp_path / "scored", **paths)
