"""Chat bot request handling for subscriptions and alert rules."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.jobs.requests import (
    MUTATING_KINDS,
    REPLIES,
    REQUEST_STATUSES,
    read_rule_history,
    serve_requests,
)
from weirwatch.operators.bot_replay import count_notifications_by_subscriber
from weirwatch.operators.replies import answer_list_requests, build_rule_replies
from weirwatch.operators.rules import (
    audit_rules,
    label_rules,
    list_rules,
    paginate_rules,
)
from weirwatch.session import materialize, new_work_folder
from weirwatch.sources.reports import export_rule_report
from weirwatch.streaming.replay import replay
from weirwatch.streaming.services import start_request_service
from weirwatch.tables import (
    ALERT_RULES,
    BOT_REQUESTS,
    SENSOR_DATA,
    SENSOR_LABELS,
    SENSORS,
    SUBSCRIBERS,
    Table,
)
from weirwatch.vocabulary import ADD, DELETE, START
