"""DataFrame -> DataFrame building blocks: typing, joins, checks and reports."""
