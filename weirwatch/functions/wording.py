"""Templates and formatters for messages sent to chat users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirwatch.functions.columns import lookup
from weirwatch.functions.numbers import printed
from weirwatch.vocabulary import ABOVE, BELOW, EQUAL, HUMIDITY, TEMPERATURE, WIND

# Bot messages are in Portuguese. Alert templates take name, threshold, unit and value, in that order.
CONDITIONS_TEMPLATE = "%s às %s\n\nTemperatura: %s°C\nUmidade: %s%%\nVento: %s km/h"
ALERT_HEADING = "Alerta acionado!\n\n"
ALERT_TEMPLATES = {
    EQUAL: "%1$s está igual a %2$s%3$s.",
    BELOW: "%1$s está abaixo dos %2$s%3$s.\n%1$s no momento é de %4$s%3$s.",
    ABOVE: "%1$s está acima dos %2$s%3$s.\n%1$s no momento é de %4$s%3$s.",
}
WEATHER_NAMES = {
    TEMPERATURE.id: "Temperatura",
    HUMIDITY.id: "Umidade",
    WIND.id: "Vento",
}
WEATHER_UNITS = {TEMPERATURE.id: "°C", HUMIDITY.id: "%", WIND.id: " km/h"}
NULL_PLACEHOLDER = "NULL"

# Replies to add-rule and delete-rule requests, by status. Other statuses fall back to UNKNOWN_COMMAND_REPLY.
RULE_REPLIES = {
    "created": "Alerta criado!",
    "unknown_sensor": "Não foi possível criar o alerta.",
    "deleted": "Alerta excluído!",
    "not_found": "Nenhum alerta com ID = %s foi encontrado.",
}
UNKNOWN_COMMAND_REPLY = "Desculpe, não entendi esse comando."
# Prompts sent after the initial reply, by status.
FOLLOW_UP_PROMPTS = {
    "bad_sensor": "Adicionar alerta para qual sensor?\n\n/TEMPERATURA\n/UMIDADE\n/VENTO",
    "bad_condition": "Qual será a condição?\n\n/IGUAL\n/MENOR_QUE\n/MAIOR_QUE",
    "bad_value": "Digite o valor de referência.\nPor exemplo: /23.",
    "invalid": "Para excluir um alerta, digite /3 novamente.",
}
WELCOME_TEMPLATE = "Olá, %s! Bem-vindo ao bot. Escolha um ambiente para continuar:\n\n/1 - Barragem\n/2 - Reservatórios"
REPORT_TITLE = "TABELA DE ALERTAS"


def format_conditions(
    measured_at: Column, temperature: Column, humidity: Column, wind: Column
) -> Column:
    """Format the reply to a request for current conditions. Missing values are shown as ``NULL``."""
    has_timestamp = measured_at.isNotNull()
    date_text = F.format_string(
        "%02d-%02d-%04d", F.day(measured_at), F.month(measured_at), F.year(measured_at)
    )
    time_text = F.format_string("%02d:%02d", F.hour(measured_at), F.minute(measured_at))
    fields = [
        F.when(has_timestamp, date_text),
        F.when(has_timestamp, time_text),
        printed(temperature),
        printed(humidity),
        printed(wind),
    ]
    return F.format_string(
        CONDITIONS_TEMPLATE,
        *(F.coalesce(field, F.lit(NULL_PLACEHOLDER)) for field in fields)
    )


def format_alert(
    condition: Column,
    threshold_text: Column,
    value: Column,
    type_id: Column,
    name: Column,
    unit: Column,
) -> Column:
    """Format the notification for a triggered rule. ``name`` and ``unit`` are fallbacks for non-weather types."""
    display_name = F.coalesce(lookup(type_id, WEATHER_NAMES), name)
    display_unit = F.coalesce(
        lookup(type_id, WEATHER_UNITS), F.concat(F.lit(" "), unit), F.lit("")
    )
    template = lookup(condition, ALERT_TEMPLATES)
    body = F.printf(
        template, display_name, threshold_text, display_unit, printed(value)
    )
    return F.concat(F.lit(ALERT_HEADING), body)


def format_rule_reply(status: Column, requested_id: Column) -> Column:
    """Format the reply to a request to add or delete a rule."""
    return F.printf(
        F.coalesce(lookup(status, RULE_REPLIES), F.lit(UNKNOWN_COMMAND_REPLY)),
        requested_id,
    )
