"""Jobs and queries over a landing root of raw trip files and the zone lookup.

Every public function here takes ``(spark, root, ...)``, where ``root`` is the
folder holding the landed tables, and returns a DataFrame.
"""
