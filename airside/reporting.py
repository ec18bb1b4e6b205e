"""Centralized logging of job metrics."""

import json
import logging

logger = logging.getLogger("airside")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics as a single JSON line. Handlers can read the raw values from ``record.figures``."""
    logger.info(
        "%s %s",
        subject,
        json.dumps(figures, default=str),
        extra={"subject": subject, "figures": figures},
    )
