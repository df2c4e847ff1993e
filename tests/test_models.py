"""Tests that models beat their baselines on holdout data, avoid leakage, and handle unusual or missing history."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallymart.models import (
    anomalies,
    clusters,
    customer_outlook,
    forecasts,
    recommendations,
)
from tallymart.sources.schemas import SALES
from tests.support import (
    TABLES,
    connect_duckdb,
    customer,
    line,
    product,
    rows,
    collect_sorted_rows,
    read_stored_table,
)


@pytest.fixture
def sample_up_to(sample_folder, tmp_path):
    """Return a function that copies the sample tables, keeping only sales up to a cutoff date and reordering them."""

    def copy_sample(cutoff):
        conn = connect_duckdb(sample_folder)
        for table in TABLES.values():
            clauses = (
                f"WHERE invoice_date <= '{cutoff}' ORDER BY product_id"
                if table is SALES
                else ""
            )
            conn.execute(
                f"COPY (FROM {table.name} {clauses}) TO '{tmp_path}/{table.name}.parquet'"
            )
        return str(tmp_path)

    return copy_sample


class TestCustomerOutlook:
    @pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
    def test_features_and_labels_are_exact(self, spark, request, tables):
        folder = request.getfixturevalue(tables)
        exact = connect_duckdb(folder).execute("""
            SELECT customer_id, min(age) FILTER (age >= 0), NOT bool_or(age BETWEEN -90 AND -1),
                   coalesce(sum(line_total) FILTER (age >= 0), 0),
                   coalesce(sum(line_total) FILTER (age BETWEEN -90 AND -1), 0)
            FROM (SELECT *, DATE '2025-03-31' - invoice_date AS age FROM fact_sales)
            JOIN dim_customer USING (customer_id) GROUP BY ALL HAVING max(age) >= 0
            """)
        churn = sorted(customer_outlook.churn_prediction(spark, folder).collect())
        clv = sorted(customer_outlook.clv_prediction(spark, folder).collect())

        assert [
            left[:3] + right[1:3] for left, right in zip(churn, clv, strict=True)
        ] == sorted(exact.fetchall())
        assert all(0 <= row.churn_probability <= 1 for row in churn)
        assert all(0 <= row.predicted_revenue < math.inf for row in clv)

    def test_churn_model_has_high_auc_and_is_calibrated(
        self, spark, sample_folder, sample_up_to, output
    ):
        scores = customer_outlook.churn_prediction(spark, sample_folder, output)

        churned, probability = np.array(rows(scores, "churned", "churn_probability")).T
        differences = probability[churned == 1, None] - probability[churned == 0]
        auc = (np.sign(differences).mean() + 1) / 2
        assert auc >= 0.85
        assert probability.mean() == pytest.approx(churned.mean(), abs=0.05)
        assert read_stored_table(
            spark, output, "churn_scores_quality"
        ).first().area_under_roc == pytest.approx(auc, abs=0.005)

        without_holdout = customer_outlook.churn_prediction(
            spark, sample_up_to(customer_outlook.CUTOFF)
        )
        assert collect_sorted_rows(
            without_holdout.drop("churned")
        ) == collect_sorted_rows(scores.drop("churned"))

    def test_clv_model_beats_mean_baseline(
        self, spark, sample_folder, sample_up_to, output
    ):
        scores = customer_outlook.clv_prediction(spark, sample_folder, output)

        actual, predicted = np.array(
            rows(scores, "actual_revenue", "predicted_revenue")
        ).T
        mae = np.abs(predicted - actual).mean()
        assert mae <= 0.6 * np.abs(actual.mean() - actual).mean()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
        assert read_stored_table(
            spark, output, "clv_scores_quality"
        ).first().mean_absolute_error == pytest.approx(mae)

        without_holdout = customer_outlook.clv_prediction(
            spark, sample_up_to(customer_outlook.CUTOFF)
        )
        assert collect_sorted_rows(
            without_holdout.drop("actual_revenue")
        ) == collect_sorted_rows(scores.drop("actual_revenue"))

    @pytest.mark.parametrize(
        "job", [customer_outlook.churn_prediction, customer_outlook.clv_prediction]
    )
    def test_stored_model_scores_without_retraining(
        self, spark, awkward_folder, output, monkeypatch, job
    ):
        expected = collect_sorted_rows(job(spark, awkward_folder, output))
        monkeypatch.delattr(customer_outlook, "fit_linear_model")
        assert (
            collect_sorted_rows(job(spark, awkward_folder, output, train=False))
            == expected
        )

    def test_churn_probability_defaults_to_half_with_insufficient_history(
        self, spark, warehouse
    ):
        folder = warehouse(sales=[line("2025-03-30")], customers=[customer("c1")])
        assert rows(customer_outlook.churn_prediction(spark, folder)) == [
            ("c1", 1, True, 0.5)
        ]


class TestClusters:
    def test_within_cluster_variance_is_low(self, spark, sample_folder):
        result = clusters.customer_clusters(spark, sample_folder)

        data = np.array(rows(result.drop("customer_id")))
        log_features = np.log1p(np.maximum(data[:, :3], 0))
        labels = data[:, 3].astype(int)
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(labels) == set(range(6))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(6)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()

    def test_stored_model_assigns_new_customers(self, spark, warehouse, output):
        def make_warehouse(**totals):
            sales = [
                line(total=total, customer_id=key) for key, total in totals.items()
            ]
            return warehouse(sales=sales, customers=map(customer, totals))

        clusters.customer_clusters(
            spark, make_warehouse(a=1, b=2, c=900, d=1000), output, clusters=2
        )

        assigned = clusters.customer_clusters(
            spark, make_warehouse(e=3, f=700, g=5000), output, train=False
        )
        assert collect_sorted_rows(assigned, "customer_id", "cluster") == [
            ("e", 0),
            ("f", 1),
            ("g", 1),
        ]

    @pytest.mark.parametrize("different", [0, 1, 6, 7])
    def test_cluster_count_is_min_of_k_and_distinct_points(
        self, spark, warehouse, different
    ):
        totals = [100_000, 1, 1.01, 1.02, 1.03, 1.04, 1.05][:different]
        totals += totals[:2] * 30
        sales = [
            line(total=total, customer_id=f"c{n}") for n, total in enumerate(totals)
        ]
        folder = warehouse(
            sales=sales, customers=[customer(row["customer_id"]) for row in sales]
        )

        assigned = set(
            rows(clusters.customer_clusters(spark, folder), "monetary", "cluster")
        )

        assert len(assigned) == different
        assert {cluster for _, cluster in assigned} == set(range(min(different, 6)))


class TestForecasts:
    def test_daily_forecast_beats_seasonal_naive_baseline(
        self, spark, sample_folder, sample_up_to, output
    ):
        result = forecasts.revenue_forecast(spark, sample_folder, output)

        actual, baseline, forecast = np.array(
            rows(result, "actual", "baseline", "forecast")
        ).T
        errors = (np.abs(forecast - actual).sum(), np.abs(baseline - actual).sum())
        assert errors[0] < 0.9 * errors[1]
        assert rows(read_stored_table(spark, output, "revenue_forecast_quality")) == [
            pytest.approx(errors)
        ]

        without_holdout = forecasts.revenue_forecast(
            spark, sample_up_to(forecasts.CUTOFF)
        )
        assert collect_sorted_rows(
            without_holdout.drop("actual")
        ) == collect_sorted_rows(result.drop("actual"))

    @pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
    def test_actuals_and_baselines_are_exact(self, spark, request, tables):
        folder = request.getfixturevalue(tables)
        exact = connect_duckdb(folder).execute("""
            SELECT category, day::DATE, coalesce(sum(line_total) FILTER (invoice_date = day), 0),
                   coalesce(sum(line_total) FILTER (
                       invoice_date BETWEEN '2025-05-25' AND '2025-05-31' AND isodow(invoice_date) = isodow(day)
                   ), 0)
            FROM fact_sales JOIN dim_product USING (product_id),
                 range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) AS days(day)
            WHERE category IS NOT NULL GROUP BY ALL HAVING min(invoice_date) <= '2025-05-31'
            """)
        result = forecasts.revenue_forecast(spark, folder).collect()
        assert sorted(row[:4] for row in result) == sorted(exact.fetchall())
        assert all(0 <= row.forecast < math.inf for row in result)

    def test_forecast_reproduces_stable_weekly_seasonality(self, spark, warehouse):
        days = [forecasts.CUTOFF - timedelta(age) for age in range(-30, 56)]
        folder = warehouse(
            sales=[line(str(day), 100 * day.weekday()) for day in days],
            products=[product("p1")],
        )
        for actual, forecast in rows(
            forecasts.revenue_forecast(spark, folder), "actual", "forecast"
        ):
            assert forecast == pytest.approx(actual, rel=1e-3)

    @pytest.mark.parametrize(
        "tables", ["sample_folder", "awkward_folder", "empty_folder"]
    )
    def test_annual_outlook_reconciles_and_stays_near_trailing_twelve_months(
        self, spark, request, tables
    ):
        folder = request.getfixturevalue(tables)
        query = "SELECT year(invoice_date) * 100 + month(invoice_date), coalesce(sum(line_total), 0) FROM fact_sales"
        revenue = Counter(
            dict(connect_duckdb(folder).execute(f"{query} GROUP BY 1").fetchall())
        )
        query = "SELECT month, coalesce(sum(budget_amount), 0) FROM fact_budget WHERE year = 2025"
        budget = Counter(
            dict(connect_duckdb(folder).execute(f"{query} GROUP BY 1").fetchall())
        )
        recent = [
            revenue[month] for month in (*range(202407, 202413), *range(202501, 202507))
        ]
        low, high = min(recent), max(recent)

        outlook = sorted(forecasts.budget_actual_forecast(spark, folder).collect())

        assert [row[:2] for row in outlook] == [
            (month, budget[month]) for month in range(1, 13)
        ]
        assert [row[2:5] for row in outlook[:6]] == [
            (actual, None, actual) for actual in recent[6:]
        ]
        for row in outlook[6:]:
            assert row.actual is None
            assert (
                low - abs(low) / 2
                <= row.forecast
                == row.outlook
                <= high + abs(high) / 2
            )
        assert [row.ytd_variance for row in outlook] == list(
            np.cumsum([row.outlook - row.budget for row in outlook])
        )

    def test_annual_outlook_follows_seasonality_and_trend(self, spark, warehouse):
        last_year = [100] * 10 + [160, 220]
        sales = [
            line(f"2024-{month:02}-15", total)
            for month, total in enumerate(last_year, 1)
        ]
        sales += [line(f"2025-{month:02}-15", 130) for month in range(1, 7)]
        outlook = forecasts.budget_actual_forecast(spark, warehouse(sales=sales))
        # Each forecast averages the same month last year plus YoY growth (30) with the trailing 12-month mean (130).
        assert collect_sorted_rows(outlook, "month", "forecast")[6:] == list(
            zip(range(7, 13), [130] * 4 + [160, 190])
        )

    def test_incomplete_month_is_excluded_from_actuals(self, spark, warehouse):
        folder = warehouse(sales=[line("2025-01-10"), line("2025-02-10", 999)])
        outlook = forecasts.budget_actual_forecast(
            spark, folder, as_of=date(2025, 2, 27)
        )
        assert collect_sorted_rows(outlook, "month", "actual")[:2] == [
            (1, 10),
            (2, None),
        ]
        assert outlook.filter("forecast > 15").isEmpty()


class TestRecommendations:
    @staticmethod
    def purchases(folder, comparison):
        result = connect_duckdb(folder).execute(f"""
            SELECT customer_id, list(product_id) FROM fact_sales
            JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
            WHERE invoice_date {comparison} '2025-03-31' GROUP BY ALL
            """)
        return defaultdict(
            set, {key: set(products) for key, products in result.fetchall()}
        )

    @pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
    def test_recommends_up_to_ten_unpurchased_products_per_customer(
        self, spark, request, monkeypatch, tables
    ):
        monkeypatch.setattr(recommendations, "_PLACES_PER_BLOCK", 4)
        folder = request.getfixturevalue(tables)
        purchased = self.purchases(folder, "<=")
        catalogue = set().union(*purchased.values())

        result = sorted(
            recommendations.product_recommendations(spark, folder).collect()
        )

        assert {row.customer_id for row in result} <= set(purchased)
        for key, products in purchased.items():
            recommended = [row for row in result if row.customer_id == key]
            assert [row.rank for row in recommended] == list(
                range(1, min(10, len(catalogue - products)) + 1)
            )
            assert len(
                {row.product_id for row in recommended} & (catalogue - products)
            ) == len(recommended)
            assert [row.score for row in recommended] == sorted(
                (row.score for row in recommended), reverse=True
            )

    def test_recommendations_beat_popularity_baseline(
        self, spark, sample_folder, sample_up_to, output
    ):
        purchased = self.purchases(sample_folder, "<=")
        holdout = self.purchases(sample_folder, ">")
        buyer_counts = Counter(
            key for products in purchased.values() for key in products
        )
        popular = sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key))
        popular_hits = sum(
            not holdout[key].isdisjoint(
                [product_id for product_id in popular if product_id not in products][
                    :10
                ]
            )
            for key, products in purchased.items()
        )

        result = collect_sorted_rows(
            recommendations.product_recommendations(spark, sample_folder, output)
        )

        hits = len(
            {key for key, _, product_id, _ in result if product_id in holdout[key]}
        )
        assert len(result) == 10 * len(purchased)
        assert hits > 1.1 * popular_hits
        assert rows(read_stored_table(spark, output, "recommendations_quality")) == [
            (hits, popular_hits)
        ]
        without_holdout = recommendations.product_recommendations(
            spark, sample_up_to(recommendations.CUTOFF)
        )
        assert collect_sorted_rows(without_holdout) == result


class TestInvoiceAnomalies:
    def test_anomalies_are_relative_to_customer_and_product_baselines(
        self, spark, warehouse
    ):
        rng = random.Random(4)
        customer_profiles = {"shop": (1, 0), "wholesaler": (200, 30)}
        costs = {"service": 20, "hardware": 90}

        def make_sale(invoice_id, buyer, item, **overrides):
            quantity, discount = customer_profiles[buyer]
            defaults = {
                "quantity": quantity * rng.randint(1, 2),
                "discount_pct": discount + rng.randint(0, 2),
                "cost_total": costs[item] + rng.randint(0, 4),
            }
            return line(
                total=100,
                invoice_id=invoice_id,
                customer_id=buyer,
                product_id=item,
                **defaults | overrides,
            )

        sales = [
            make_sale(f"{buyer}-{n}", buyer, item)
            for n in range(150)
            for buyer in customer_profiles
            for item in costs
        ]
        sales += [
            make_sale("bulk", "shop", "hardware", quantity=200),
            make_sale("favour", "shop", "hardware", discount_pct=30),
            make_sale("thin", "wholesaler", "service", cost_total=90),
        ]
        folder = warehouse(
            sales=sales,
            customers=[customer(key) for key in customer_profiles],
            products=[product(key) for key in costs],
        )

        flagged = anomalies.invoice_anomaly_scores(spark, folder).filter("needs_review")

        assert collect_sorted_rows(flagged, "invoice_id", "reason") == [
            ("bulk", "quantity"),
            ("favour", "discount"),
            ("thin", "margin"),
        ]

    @pytest.mark.parametrize(
        "tables", ["sample_folder", "awkward_folder", "empty_folder"]
    )
    def test_every_invoice_is_scored_and_few_need_review(self, spark, request, tables):
        folder = request.getfixturevalue(tables)
        exact = connect_duckdb(folder).execute(
            "SELECT invoice_id, count(*), sum(line_total) FROM fact_sales WHERE invoice_id IS NOT NULL GROUP BY ALL"
        )
        result = anomalies.invoice_anomaly_scores(spark, folder).collect()
        assert sorted(row[:3] for row in result) == sorted(exact.fetchall())
        assert all(0 <= row.anomaly_score < math.inf for row in result)
        assert sum(row.needs_review for row in result) <= 0.03 * len(result)
