"""Classification of receiver response codes into delivery statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import when

SENT = "sent"
REJECTED = "failed_permanently"
TRANSIENT = "failed_transient"

# Inclusive ranges of retryable HTTP status codes.
TRANSIENT_CODES = ((300, 399), (408, 408), (425, 425), (429, 429), (500, 599))


def is_accepted(code: Column) -> Column:
    """Check whether the receiver accepted the document (2xx). Never null."""
    return code.isNotNull() & code.between(200, 299)


def is_transient(code: Column) -> Column:
    """Check whether the code is retryable, including null (a transport error). Never null."""
    transient = code.isNull()
    for low, high in TRANSIENT_CODES:
        transient |= code.between(low, high)
    return transient


def delivery_status(code: Column) -> Column:
    """Map a response code to `SENT`, `TRANSIENT` or `REJECTED`. Unexpected codes are `REJECTED`."""
    return (
        when(is_accepted(code), SENT)
        .when(is_transient(code), TRANSIENT)
        .otherwise(REJECTED)
    )
