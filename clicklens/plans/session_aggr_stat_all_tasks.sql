-- The session summary of every valid session task.
SELECT s.* FROM {{session_aggr_stat}} s JOIN task t ON t.task_id = s.task_id WHERE t.task_type = 'session'
