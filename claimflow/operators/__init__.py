"""DataFrame -> DataFrame transforms of the payment domain. None of them touches storage."""
