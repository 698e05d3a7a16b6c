"""DataFrame -> DataFrame operators. Each works on batch tables; ``tidewater.streaming``
holds the continuous forms where a stream needs different machinery."""
