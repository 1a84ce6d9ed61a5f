"""DataFrame transformations that implement the business rules.

Parameter names indicate the expected input:

- ``bronze``: all readings, with ``sensor_id``, ``ts``, ``value``, ``file_name`` and ``loaded_at``.
- ``silver``: the result of ``readings.filter_valid_readings``; ``gold``: that of ``readings.minute_means``.
- ``sensors``: a stored copy of ``sensors.get_current_sensors``.
- ``flows``: the result of ``flows.filter_dated_flows``; ``daily`` and ``hourly``: its balances.
- ``measurements``: ``signal_id``, ``ts`` and ``value``, passed through ``series.filter_valid_measurements`` for calculations.
- ``register``: a stored copy of ``grid.build_signal_lookup``.
- ``members``: raw account records; ``accounts``: the result of ``overlap.user_accounts``.
"""
