"""Marketing and player reports.

Reports take cleaned inputs from the operators: ``costs`` from ``build_report_costs``, ``users``
from ``users``, ``players`` from ``players`` and ``logins`` from ``get_valid_events``. Window
functions only run over daily aggregates, so window partitions do not grow with data volume.
"""
