"""Dashboard assistant that routes user questions by keyword and answers them from report metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.text import (
    contains_any,
    is_blank,
    format_template,
    remove_spaces,
)
from churnforge.reports.dashboard import DashboardReports

REJECTED, FALLBACK = "rejected", "fallback"


@dataclass(frozen=True)
class IntentConfig:
    """Keywords per intent, in order of precedence, and answer templates filled from `DashboardReports.figures`."""

    keywords: Mapping[str, Sequence[str]]
    answers: Mapping[str, str]


# Keywords and answer templates for the current and legacy versions of the assistant.
CURRENT_INTENT_CONFIG = IntentConfig(
    keywords={
        "users": ("多少用户", "用户数", "总用户"),
        "churn": ("流失率", "流失比例"),
        "category": ("品类", "类别", "最受欢迎"),
        "lifecycle": ("新用户", "任期", "生命周期", "高风险"),
        "orders": ("订单", "下单"),
    },
    answers={
        "users": "数据集中共有{users:,}名用户。",
        "churn": "总体流失率为{churn_rate:.1%}，共有{churned:,}名流失用户。",
        "category": "用户数最多的偏好品类是{largest.category}，共有{largest.users:,}名用户。",
        "lifecycle": "{riskiest.stage}的流失率最高，为{riskiest.churn_rate:.1%}。该结论仅描述数据现象。",
        "orders": "用户平均订单数为{avg_orders:.2f}单，中位数为{median_orders:.0f}单。",
        FALLBACK: "我暂时只能回答总用户数、总体流失率、偏好品类、生命周期风险和订单情况。请换一种更具体的问法。",
        REJECTED: "请输入一个与项目数据有关的问题。",
    },
)
LEGACY_INTENT_CONFIG = IntentConfig(
    keywords={
        "users": ("多少用户", "用户数", "总用户"),
        "churn": ("流失",),
        "category": ("品类",),
        "lifecycle": ("生命周期", "风险最高", "新用户"),
        "orders": ("订单",),
    },
    answers={
        "users": "数据集中共有{users:,}名用户。",
        "churn": "平台整体流失率为{churn_rate:.1%}，总流失用户{churned:d}人。",
        "category": "用户数量最多的品类是{largest.category}，共{largest.users:d}位用户。",
        "lifecycle": "流失风险最高的生命周期分组是{riskiest.stage}，流失率{riskiest.churn_rate:.1%}。",
        "orders": "平台用户平均订单数为{avg_orders:.2f}单。",
        FALLBACK: "暂时无法识别该问题，请更换与用户、流失、品类、订单相关的提问。",
        REJECTED: "请输入一个与项目数据有关的问题。",
    },
)
INTENT_CONFIGS = {"current": CURRENT_INTENT_CONFIG, "earlier": LEGACY_INTENT_CONFIG}


def intent(config: IntentConfig = CURRENT_INTENT_CONFIG) -> Column:
    """Return the first intent with a keyword in `question`, ignoring spaces. Blank questions are rejected."""
    question = F.col("question")
    text = remove_spaces(question)
    keyword_rules = [
        (contains_any(text, keywords), name)
        for name, keywords in config.keywords.items()
    ]
    return first_match([*keyword_rules, (is_blank(question), REJECTED)], FALLBACK)


def compare_routing(questions: DataFrame) -> DataFrame:
    """Compare each question's current and legacy intent. Routing precedes deduplication to avoid shuffling the text."""
    routed = questions.select(
        "question_id",
        intent(CURRENT_INTENT_CONFIG).alias("intent"),
        intent(LEGACY_INTENT_CONFIG).alias("earlier_intent"),
    )
    return routed.distinct().withColumn(
        "differs", F.col("intent") != F.col("earlier_intent")
    )


def answer(
    questions: DataFrame,
    reports: DashboardReports,
    config: IntentConfig = CURRENT_INTENT_CONFIG,
) -> DataFrame:
    """Return each distinct question's `intent` and `answer`. The answer is null if a required metric is missing."""
    answer_structs = [
        F.struct(F.lit(name).alias("intent"), format_template(template).alias("answer"))
        for name, template in config.answers.items()
    ]
    answer_per_intent = reports.figures().select(F.inline(F.array(*answer_structs)))
    routed = questions.select("question_id", intent(config).alias("intent")).distinct()
    return routed.join(F.broadcast(answer_per_intent), "intent", "left").select(
        "question_id", "intent", "answer"
    )
