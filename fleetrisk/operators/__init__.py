"""DataFrame transformations. Outside ``cleaning``, ``alarms`` and ``accidents`` refer to the cleaned tables."""
