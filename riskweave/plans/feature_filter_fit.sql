-- Columns dropped from the training feature table: suffix _AVG/_MODE, or at most one distinct value.
SELECT column_name, reason FROM drops
