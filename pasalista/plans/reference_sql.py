"""Reference SQL (DuckDB dialect) for the reports whose results are exactly
defined, run over the source tables registered as views under their own names.
The tests compare each Spark report with its statement. Dates use the default
run date 2025-06-27 (term 2025/2, look-back cut-off 2025-05-30).
"""

# Labelled recent sessions of the current container, with the joins of the job.
_RECENT = """
WITH term AS (SELECT min(id_periodo) AS id_periodo FROM periodos WHERE anio = 2025 AND periodo = 2),
cont AS (SELECT min(id_contenedor) AS id_contenedor FROM contenedor
         WHERE id_periodo = (SELECT id_periodo FROM term)),
slots AS (
  SELECT h.id_horario, h.id_persona, h.id_contenedor, h.id_escuela, h.dia_horario FROM horario h
  WHERE h.id_contenedor = (SELECT id_contenedor FROM cont)
    AND h.id_persona IN (SELECT id_persona FROM persona)),
facts AS (
  SELECT s.id_persona, s.id_horario, s.dia_horario, a.fecha_asistencia,
         CAST(CASE WHEN a.validacion_asistencia = 1 THEN 2 WHEN r.validacion_retardo = 1 THEN 1
                   WHEN f.validacion_falta = 1 THEN 0 END AS INTEGER) AS tipo_asistencia
  FROM slots s
  LEFT JOIN asistencia a ON a.id_horario = s.id_horario AND a.fecha_asistencia >= DATE '2025-05-30'
  LEFT JOIN retardo r ON r.id_horario = s.id_horario AND r.fecha_retardo = a.fecha_asistencia
  LEFT JOIN falta f ON f.id_horario = s.id_horario AND f.fecha_falta = a.fecha_asistencia),
stats AS (
  SELECT id_persona, id_horario, count(tipo_asistencia) AS total_clases,
         count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas,
         count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos
  FROM facts GROUP BY 1, 2),
absent_dates AS (
  SELECT id_persona, id_horario, fecha_asistencia AS fecha, count(*) AS n
  FROM facts WHERE tipo_asistencia = 0 GROUP BY 1, 2, 3),
gaps AS (
  SELECT *, CASE WHEN fecha - lag(fecha) OVER (PARTITION BY id_persona, id_horario ORDER BY fecha) > 7
                 THEN 1 ELSE 0 END AS new_run
  FROM absent_dates),
runs AS (
  SELECT id_persona, id_horario,
         CAST(1 + sum(new_run) OVER (PARTITION BY id_persona, id_horario ORDER BY fecha
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_no,
         fecha, n
  FROM gaps),
run_rows AS (
  SELECT id_persona, id_horario, run_no, CAST(sum(n) AS BIGINT) AS num_faltas,
         min(fecha) AS primera_falta, max(fecha) AS ultima_falta
  FROM runs GROUP BY 1, 2, 3),
streaks AS (SELECT id_persona, id_horario, num_faltas, ultima_falta FROM run_rows WHERE num_faltas >= 3),
schools AS (SELECT id_horario, min(id_escuela) AS id_escuela FROM horario GROUP BY 1),
alerts AS (
  SELECT s.id_persona, s.id_horario, sc.id_escuela,
         'ALERTA: ' || CAST(s.num_faltas AS VARCHAR) || ' faltas consecutivas (última: '
           || strftime(s.ultima_falta, '%Y-%m-%d') || ')' AS resultado_prediccion
  FROM streaks s LEFT JOIN schools sc USING (id_horario))
"""

# Every recorded session over the whole history, counted once.
_SESSIONS = """
WITH slot AS (
  SELECT id_horario, min(id_persona) AS id_persona, min(id_escuela) AS id_escuela,
         min(id_contenedor) AS id_contenedor
  FROM horario GROUP BY 1),
a AS (SELECT id_horario, fecha_asistencia AS fecha, count(*) AS n_rows,
             bool_or(coalesce(validacion_asistencia = 1, false)) AS p FROM asistencia GROUP BY 1, 2),
r AS (SELECT id_horario, fecha_retardo AS fecha, count(*) AS n_r,
             bool_or(coalesce(validacion_retardo = 1, false)) AS l FROM retardo GROUP BY 1, 2),
f AS (SELECT id_horario, fecha_falta AS fecha, count(*) AS n_f,
             bool_or(coalesce(validacion_falta = 1, false)) AS ab FROM falta GROUP BY 1, 2),
sessions AS (
  SELECT a.id_horario, a.fecha, s.id_persona, s.id_escuela, s.id_contenedor,
         CAST(CASE WHEN a.p THEN 2 WHEN coalesce(r.l, false) THEN 1 WHEN coalesce(f.ab, false) THEN 0 END
              AS INTEGER) AS tipo_asistencia,
         a.n_rows, coalesce(r.n_r, 0) AS n_retardo, coalesce(f.n_f, 0) AS n_falta
  FROM a JOIN slot s USING (id_horario)
  LEFT JOIN r USING (id_horario, fecha) LEFT JOIN f USING (id_horario, fecha)),
termed AS (
  SELECT s.*, c.id_periodo FROM sessions s LEFT JOIN contenedor c USING (id_contenedor)),
hist_dates AS (
  SELECT id_horario, id_persona, fecha,
         CASE WHEN fecha - lag(fecha) OVER (PARTITION BY id_horario ORDER BY fecha) > 7 THEN 1 ELSE 0 END AS new_run
  FROM sessions WHERE tipo_asistencia = 0),
hist_runs AS (
  SELECT id_horario, id_persona,
         sum(new_run) OVER (PARTITION BY id_horario ORDER BY fecha
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no, fecha
  FROM hist_dates),
all_runs AS (
  SELECT id_persona, id_horario, run_no, count(*) AS num_faltas, min(fecha) AS primera_falta,
         max(fecha) AS ultima_falta
  FROM hist_runs GROUP BY 1, 2, 3)
"""

CURRENT_TERM = """
WITH t AS (SELECT count(*) AS n_terms, min(id_periodo) AS id_periodo FROM periodos
           WHERE anio = 2025 AND periodo = 2)
SELECT CAST(2025 AS INTEGER) AS anio, CAST(2 AS INTEGER) AS periodo, t.n_terms, t.id_periodo,
       (SELECT count(*) FROM contenedor c WHERE c.id_periodo = t.id_periodo) AS n_containers,
       (SELECT min(id_contenedor) FROM contenedor c WHERE c.id_periodo = t.id_periodo) AS id_contenedor
FROM t
"""

TERM_SLOTS = _RECENT + "SELECT id_horario, id_persona, id_contenedor, id_escuela, dia_horario FROM slots"

ATTENDANCE_FACTS = _RECENT + "SELECT * FROM facts"

SLOT_STATISTICS = _RECENT + """
SELECT id_persona, id_horario, total_clases, faltas, retardos,
       faltas / NULLIF(total_clases, 0) AS porc_falta, retardos / NULLIF(total_clases, 0) AS porc_retardo
FROM stats
"""

ABSENCE_RUNS = _RECENT + "SELECT * FROM run_rows"

ABSENCE_STREAKS = _RECENT + "SELECT * FROM streaks"

STREAK_ALERT_MESSAGES = _RECENT + "SELECT * FROM alerts"

RECENT_STREAK_ALERTS = _RECENT + """
SELECT id_persona, id_horario, id_escuela, DATE '2025-06-27' AS fecha_prediccion, resultado_prediccion
FROM alerts WHERE id_escuela IS NOT NULL
"""

PREDICTIONS_APPEND = _RECENT + """
SELECT id_persona, id_horario, id_escuela, fecha_prediccion, resultado_prediccion FROM predicciones
UNION ALL
SELECT id_persona, id_horario, id_escuela, DATE '2025-06-27', resultado_prediccion
FROM alerts WHERE id_escuela IS NOT NULL
"""

ALERT_SCHOOL_REJECTS = _RECENT + """
SELECT a.id_persona, a.id_horario, a.resultado_prediccion,
       CASE WHEN NOT EXISTS (SELECT 1 FROM horario h WHERE h.id_horario = a.id_horario) THEN 'unknown_slot'
            ELSE 'null_school' END AS reason
FROM alerts a WHERE a.id_escuela IS NULL
"""

RISK_CANDIDATES = _RECENT + """
SELECT id_persona, id_horario, faltas / NULLIF(total_clases, 0) AS porc_falta,
       retardos / NULLIF(total_clases, 0) AS porc_retardo
FROM stats
WHERE coalesce(faltas / NULLIF(total_clases, 0) > 0.1, false)
   OR coalesce(retardos / NULLIF(total_clases, 0) > 0.1, false)
"""

INPUT_CHECKS = _RECENT + """
, n AS (
  SELECT 'term' AS "check", (SELECT count(*) FROM periodos WHERE anio = 2025 AND periodo = 2) AS n_rows
  UNION ALL SELECT 'container', (SELECT count(*) FROM contenedor WHERE id_periodo = (SELECT id_periodo FROM term))
  UNION ALL SELECT 'facts', (SELECT count(*) FROM facts)
  UNION ALL SELECT 'stats', (SELECT count(*) FROM stats))
SELECT "check", n_rows, n_rows > 0 AS passed FROM n
"""

RISK_TRAINING_SET = _RECENT + """
SELECT f.id_persona, f.id_horario, f.fecha_asistencia,
       CAST(isodow(f.fecha_asistencia) - 1 AS INTEGER) AS dia_semana,
       CAST(day(f.fecha_asistencia) AS INTEGER) AS dia_mes,
       s.faltas / NULLIF(s.total_clases, 0) AS porc_falta, s.retardos / NULLIF(s.total_clases, 0) AS porc_retardo,
       f.tipo_asistencia AS label,
       CASE f.tipo_asistencia WHEN 0 THEN 2.0 WHEN 1 THEN 1.5 ELSE 1.0 END::DOUBLE AS weight
FROM facts f JOIN stats s USING (id_persona, id_horario)
WHERE f.tipo_asistencia IS NOT NULL
"""

SLOTS_WITHOUT_RECENT_RECORDS = _RECENT + """
SELECT s.id_horario, min(s.id_persona) AS id_persona, min(s.id_escuela) AS id_escuela,
       (SELECT max(a.fecha_asistencia) FROM asistencia a
        WHERE a.id_horario = s.id_horario AND a.fecha_asistencia <= DATE '2025-06-27') AS last_fecha
FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM asistencia a WHERE a.id_horario = s.id_horario
                  AND a.fecha_asistencia BETWEEN DATE '2025-05-30' AND DATE '2025-06-27')
GROUP BY s.id_horario
"""

ACADEMIC_TERM_CALENDAR = """
WITH d AS (
  SELECT fecha, count(*) AS n_marks FROM (
    SELECT fecha_asistencia AS fecha FROM asistencia UNION ALL SELECT fecha_retardo FROM retardo
    UNION ALL SELECT fecha_falta FROM falta) GROUP BY 1),
t AS (SELECT anio, periodo, min(id_periodo) AS id_periodo FROM periodos GROUP BY 1, 2)
SELECT d.fecha, CAST(year(d.fecha) AS INTEGER) AS anio,
       CAST(CASE WHEN month(d.fecha) BETWEEN 2 AND 7 THEN 2 ELSE 1 END AS INTEGER) AS periodo,
       t.id_periodo, d.n_marks
FROM d LEFT JOIN t ON t.anio = year(d.fecha)
  AND t.periodo = CASE WHEN month(d.fecha) BETWEEN 2 AND 7 THEN 2 ELSE 1 END
"""

SESSION_OUTCOMES_HISTORY = _SESSIONS + """
SELECT id_horario, fecha, id_persona, id_escuela, id_contenedor, tipo_asistencia, n_rows FROM sessions
"""

TERM_SLOT_STATISTICS = _SESSIONS + """
SELECT id_periodo, id_horario, id_persona, count(*) AS sessions, count(tipo_asistencia) AS total_clases,
       count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas, count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos,
       (count(*) FILTER (WHERE tipo_asistencia = 0)) / NULLIF(count(tipo_asistencia), 0) AS porc_falta,
       (count(*) FILTER (WHERE tipo_asistencia = 1)) / NULLIF(count(tipo_asistencia), 0) AS porc_retardo
FROM termed GROUP BY 1, 2, 3
"""

TEACHER_TERM_SCORECARD = _SESSIONS + """
, slot_term AS (SELECT DISTINCT id_horario, id_periodo FROM termed),
longest AS (
  SELECT r.id_persona, st.id_periodo, max(r.num_faltas) AS longest_run
  FROM all_runs r JOIN slot_term st USING (id_horario) WHERE r.num_faltas >= 3 GROUP BY 1, 2)
SELECT c.id_persona, c.id_periodo, c.slots, c.total_clases, c.faltas, c.retardos,
       c.faltas / NULLIF(c.total_clases, 0) AS porc_falta, c.retardos / NULLIF(c.total_clases, 0) AS porc_retardo,
       coalesce(l.longest_run, 0) AS longest_run
FROM (SELECT id_persona, id_periodo, count(DISTINCT id_horario) AS slots, count(tipo_asistencia) AS total_clases,
             count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas,
             count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos
      FROM termed GROUP BY 1, 2) c
LEFT JOIN longest l ON l.id_persona = c.id_persona AND l.id_periodo IS NOT DISTINCT FROM c.id_periodo
"""

SCHOOL_TERM_RATES = _SESSIONS + """
SELECT id_escuela, id_periodo, count(DISTINCT id_horario) AS slots, count(DISTINCT id_persona) AS teachers,
       count(tipo_asistencia) AS total_clases, count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas,
       count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos,
       (count(*) FILTER (WHERE tipo_asistencia = 0)) / NULLIF(count(tipo_asistencia), 0) AS porc_falta,
       (count(*) FILTER (WHERE tipo_asistencia = 1)) / NULLIF(count(tipo_asistencia), 0) AS porc_retardo
FROM termed GROUP BY 1, 2
"""

SCHOOL_MONTHLY_TREND = _SESSIONS + """
SELECT id_escuela, CAST(date_trunc('month', fecha) AS DATE) AS mes, count(tipo_asistencia) AS total_clases,
       count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas, count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos,
       (count(*) FILTER (WHERE tipo_asistencia = 0)) / NULLIF(count(tipo_asistencia), 0) AS porc_falta,
       (count(*) FILTER (WHERE tipo_asistencia = 1)) / NULLIF(count(tipo_asistencia), 0) AS porc_retardo
FROM sessions GROUP BY 1, 2
"""

WEEKDAY_ABSENCE_PROFILE = _SESSIONS + """
SELECT id_escuela, CAST(isodow(fecha) - 1 AS INTEGER) AS dia_semana, count(tipo_asistencia) AS total_clases,
       count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas, count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos,
       (count(*) FILTER (WHERE tipo_asistencia = 0)) / NULLIF(count(tipo_asistencia), 0) AS porc_falta,
       (count(*) FILTER (WHERE tipo_asistencia = 1)) / NULLIF(count(tipo_asistencia), 0) AS porc_retardo
FROM sessions GROUP BY 1, 2
"""

DAILY_SCHOOL_ATTENDANCE = _SESSIONS + """
SELECT id_escuela, fecha, count(*) AS sessions, count(*) FILTER (WHERE tipo_asistencia = 2) AS presentes,
       count(*) FILTER (WHERE tipo_asistencia = 1) AS retardos, count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas,
       count(*) FILTER (WHERE tipo_asistencia IS NULL) AS sin_validar
FROM sessions GROUP BY 1, 2
"""

ABSENCE_STREAKS_HISTORY = _SESSIONS + """
SELECT id_persona, id_horario, num_faltas, primera_falta, ultima_falta FROM all_runs WHERE num_faltas >= 3
"""

LONGEST_ABSENCE_STREAK = _SESSIONS + """
SELECT id_horario, id_persona, num_faltas AS longest_run, primera_falta AS run_start, ultima_falta AS run_end
FROM (SELECT *, row_number() OVER (PARTITION BY id_horario ORDER BY num_faltas DESC, primera_falta) AS rn
      FROM all_runs)
WHERE rn = 1
"""

TEACHER_ABSENCE_EPISODES = _SESSIONS + """
, d AS (SELECT id_persona, fecha, count(*) AS n FROM sessions WHERE tipo_asistencia = 0 GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN fecha - lag(fecha) OVER (PARTITION BY id_persona ORDER BY fecha) > 7 THEN 1 ELSE 0 END AS nw
      FROM d),
e AS (SELECT *, sum(nw) OVER (PARTITION BY id_persona ORDER BY fecha
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g),
s AS (SELECT e.id_persona, e.ep, count(DISTINCT x.id_horario) AS slots
      FROM e JOIN sessions x ON x.id_persona = e.id_persona AND x.fecha = e.fecha AND x.tipo_asistencia = 0
      GROUP BY 1, 2)
SELECT e.id_persona, min(e.fecha) AS episode_start, max(e.fecha) AS episode_end, count(*) AS absence_days,
       CAST(sum(e.n) AS BIGINT) AS absent_sessions, any_value(s.slots) AS slots
FROM e JOIN s USING (id_persona, ep)
GROUP BY e.id_persona, e.ep HAVING count(*) >= 3
"""

TEACHER_LEAVE_CALENDAR = _SESSIONS + """
, d AS (SELECT id_persona, fecha FROM sessions WHERE tipo_asistencia = 0 GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN fecha - lag(fecha) OVER (PARTITION BY id_persona ORDER BY fecha) > 7 THEN 1 ELSE 0 END AS nw
      FROM d),
e AS (SELECT *, sum(nw) OVER (PARTITION BY id_persona ORDER BY fecha
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g),
k AS (SELECT id_persona, ep, min(fecha) AS episode_start FROM e GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT x.id_persona, k.episode_start, CAST(date_trunc('week', x.fecha) AS DATE) AS week_start, x.id_escuela,
       count(DISTINCT x.fecha) AS absence_days, count(*) AS absent_sessions,
       count(DISTINCT x.id_horario) AS slots
FROM sessions x
JOIN e ON e.id_persona = x.id_persona AND e.fecha = x.fecha
JOIN k ON k.id_persona = e.id_persona AND k.ep = e.ep
WHERE x.tipo_asistencia = 0
GROUP BY 1, 2, 3, 4
"""

SLOT_ROLLING_ABSENCE_RATE = _SESSIONS + """
, l AS (SELECT id_horario, fecha, tipo_asistencia FROM sessions WHERE tipo_asistencia IS NOT NULL)
SELECT a.id_horario, a.fecha, count(*) AS sessions_28d,
       count(*) FILTER (WHERE b.tipo_asistencia = 0) AS absences_28d,
       (count(*) FILTER (WHERE b.tipo_asistencia = 0)) / count(*) AS rate_28d
FROM l a JOIN l b ON b.id_horario = a.id_horario AND b.fecha BETWEEN a.fecha - 27 AND a.fecha
GROUP BY 1, 2
"""

TEACHER_ABSENCE_TOP10 = _SESSIONS + """
, p AS (
  SELECT id_escuela, id_periodo, id_persona, count(tipo_asistencia) AS total_clases,
         count(*) FILTER (WHERE tipo_asistencia = 0) AS faltas
  FROM termed WHERE id_escuela IS NOT NULL GROUP BY 1, 2, 3 HAVING count(tipo_asistencia) >= 20),
ranked AS (SELECT *, faltas / total_clases AS porc_falta,
             row_number() OVER (PARTITION BY id_escuela, id_periodo
                                ORDER BY faltas / total_clases DESC, faltas DESC, id_persona) AS rank_no FROM p)
SELECT id_escuela, id_periodo, CAST(rank_no AS INTEGER) AS rank_no, id_persona, total_clases, faltas, porc_falta
FROM ranked WHERE rank_no <= 10
"""

SCHOOL_ABSENCE_RANKING = _SESSIONS + """
, s AS (
  SELECT id_escuela, id_periodo, count(tipo_asistencia) AS total_clases,
         (count(*) FILTER (WHERE tipo_asistencia = 0)) / NULLIF(count(tipo_asistencia), 0) AS porc_falta
  FROM termed GROUP BY 1, 2)
SELECT id_periodo, id_escuela, porc_falta, total_clases,
       CAST(dense_rank() OVER (PARTITION BY id_periodo ORDER BY porc_falta DESC) AS INTEGER) AS dense_rank
FROM s WHERE id_escuela IS NOT NULL AND porc_falta IS NOT NULL
"""

CHRONIC_ABSENCE_TEACHERS = TEACHER_TERM_SCORECARD.replace(
    "SELECT c.id_persona, c.id_periodo, c.slots,", ", card AS (SELECT c.id_persona, c.id_periodo, c.slots,", 1
).rstrip() + """
)
SELECT id_persona, id_periodo, total_clases, faltas, porc_falta, longest_run,
       id_persona IN (SELECT id_persona FROM persona) AS in_persona
FROM card WHERE total_clases >= 20 AND porc_falta >= 0.2
"""

CONTAINER_COVERAGE = _SESSIONS + """
, h AS (SELECT id_contenedor, count(DISTINCT id_horario) AS slots, count(DISTINCT id_persona) AS teachers,
               count(DISTINCT id_escuela) AS schools FROM horario GROUP BY 1),
s AS (SELECT id_contenedor, count(*) AS sessions, min(fecha) AS first_fecha, max(fecha) AS last_fecha
      FROM sessions GROUP BY 1)
SELECT c.id_contenedor, c.id_periodo, coalesce(h.slots, 0) AS slots, coalesce(h.teachers, 0) AS teachers,
       coalesce(h.schools, 0) AS schools, coalesce(s.sessions, 0) AS sessions, s.first_fecha, s.last_fecha
FROM contenedor c LEFT JOIN h USING (id_contenedor) LEFT JOIN s USING (id_contenedor)
"""

ABSENCE_TRANSITION_COUNTS = _SESSIONS + """
, p AS (SELECT id_escuela, lag(tipo_asistencia) OVER (PARTITION BY id_horario ORDER BY fecha) AS from_label,
               tipo_asistencia AS to_label
        FROM sessions WHERE tipo_asistencia IS NOT NULL)
SELECT id_escuela, from_label, to_label, count(*) AS n_pairs FROM p WHERE from_label IS NOT NULL GROUP BY 1, 2, 3
"""

UNLABELLED_SESSIONS = _SESSIONS + """
SELECT id_horario, fecha, id_escuela, n_rows AS n_asistencia, n_retardo, n_falta
FROM sessions WHERE tipo_asistencia IS NULL
"""

UNKNOWN_TEACHER_SLOTS = _SESSIONS + """
SELECT s.id_horario, s.id_persona, s.id_contenedor, s.id_escuela,
       (SELECT count(*) FROM sessions x WHERE x.id_horario = s.id_horario) AS sessions
FROM slot s WHERE s.id_persona NOT IN (SELECT id_persona FROM persona)
"""

SLOTS_WITHOUT_SCHOOL = _SESSIONS + """
SELECT s.id_horario, s.id_persona, s.id_contenedor,
       (SELECT count(*) FROM sessions x WHERE x.id_horario = s.id_horario) AS sessions
FROM slot s WHERE s.id_escuela IS NULL
"""

# Canonical weekday number of a free-text day: NFC, trimmed, lower case, no accents.
_DAY_NUM = """
CASE strip_accents(lower(trim(nfc_normalize(dia_horario))))
  WHEN 'lunes' THEN 0 WHEN 'martes' THEN 1 WHEN 'miercoles' THEN 2 WHEN 'jueves' THEN 3
  WHEN 'viernes' THEN 4 WHEN 'sabado' THEN 5 WHEN 'domingo' THEN 6 END
"""

SCHEDULE_DAY_NORMALIZATION = f"""
WITH h AS (SELECT DISTINCT id_horario, dia_horario FROM horario),
n AS (SELECT id_horario, dia_horario, CAST({_DAY_NUM} AS INTEGER) AS dia_num FROM h)
SELECT id_horario, dia_horario,
       (['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'])[dia_num + 1] AS dia_norm,
       dia_num
FROM n
"""

TEACHER_WEEKLY_LOAD = f"""
WITH h AS (SELECT DISTINCT id_horario, id_persona, id_contenedor, id_escuela, dia_horario FROM horario)
SELECT id_persona, id_contenedor, CAST({_DAY_NUM} AS INTEGER) AS dia_num,
       count(DISTINCT id_horario) AS slots, count(DISTINCT id_escuela) AS schools
FROM h GROUP BY 1, 2, 3
"""

OFF_SCHEDULE_SESSIONS = _SESSIONS + f"""
, d AS (SELECT DISTINCT id_horario, CAST({_DAY_NUM} AS INTEGER) AS dia_num FROM horario)
SELECT s.id_horario, s.fecha, d.dia_num, CAST(isodow(s.fecha) - 1 AS INTEGER) AS dia_semana, s.tipo_asistencia
FROM sessions s JOIN d USING (id_horario)
WHERE d.dia_num IS NOT NULL AND isodow(s.fecha) - 1 <> d.dia_num
"""

_KEYS = """
WITH known AS (SELECT DISTINCT id_horario FROM horario),
k AS (
  SELECT id_horario, fecha, bool_or(p) AS present, bool_or(l) AS late, bool_or(ab) AS absent,
         count(*) FILTER (WHERE src = 'a') AS n_a
  FROM (SELECT id_horario, fecha_asistencia AS fecha, coalesce(validacion_asistencia = 1, false) AS p,
               false AS l, false AS ab, 'a' AS src FROM asistencia
        UNION ALL SELECT id_horario, fecha_retardo, false, coalesce(validacion_retardo = 1, false), false, 'r'
        FROM retardo
        UNION ALL SELECT id_horario, fecha_falta, false, false, coalesce(validacion_falta = 1, false), 'f'
        FROM falta)
  WHERE id_horario IN (SELECT id_horario FROM known)
  GROUP BY 1, 2)
"""

CONFLICTING_MARK_SESSIONS = _KEYS + """
SELECT id_horario, fecha, present, late, absent FROM k
WHERE CAST(present AS INTEGER) + CAST(late AS INTEGER) + CAST(absent AS INTEGER) >= 2
"""

INVISIBLE_ABSENCES = _KEYS + """
SELECT id_horario, fecha, late, absent FROM k WHERE n_a = 0 AND (late OR absent)
"""

_MARKS = """
WITH m AS (
  SELECT 'asistencia' AS table_name, id_horario, fecha_asistencia AS fecha, validacion_asistencia AS flag,
         hora_registro FROM asistencia
  UNION ALL SELECT 'retardo', id_horario, fecha_retardo, validacion_retardo, hora_registro FROM retardo
  UNION ALL SELECT 'falta', id_horario, fecha_falta, validacion_falta, hora_registro FROM falta)
"""

FUTURE_DATED_MARKS = _MARKS + """
SELECT table_name, id_horario, fecha, hora_registro, CAST(fecha - DATE '2025-06-27' AS INTEGER) AS days_ahead
FROM m WHERE fecha > DATE '2025-06-27'
"""

LATE_CAPTURED_MARKS = _MARKS + """
SELECT table_name, id_horario, fecha, hora_registro, CAST(CAST(hora_registro AS DATE) - fecha AS INTEGER) AS delay_days
FROM m WHERE hora_registro IS NOT NULL AND CAST(hora_registro AS DATE) - fecha > 7
"""

ORPHAN_MARK_SLOTS = _MARKS + """
SELECT table_name, id_horario, count(*) AS n_rows, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM m WHERE id_horario NOT IN (SELECT id_horario FROM horario) GROUP BY 1, 2
"""

MARK_QUARANTINE = _MARKS + """
, known AS (SELECT DISTINCT id_horario FROM horario)
SELECT table_name, id_horario, fecha, hora_registro, 'unknown_slot' AS reason FROM m
WHERE id_horario NOT IN (SELECT id_horario FROM known)
UNION ALL SELECT table_name, id_horario, fecha, hora_registro, 'bad_flag' FROM m
WHERE flag IS NULL OR flag NOT IN (0, 1)
UNION ALL SELECT table_name, id_horario, fecha, hora_registro, 'future_date' FROM m
WHERE fecha > DATE '2025-06-27'
"""

DUPLICATE_MARKS = """
WITH g AS (
  SELECT 'asistencia' AS table_name, id_horario, fecha_asistencia AS fecha, count(*) AS n_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asistencia x
                      WHERE x.id_horario = a.id_horario AND x.fecha_asistencia = a.fecha_asistencia)) AS exact_repeats,
         count(DISTINCT validacion_asistencia) AS n_flags
  FROM asistencia a GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'retardo', id_horario, fecha_retardo, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retardo x
                      WHERE x.id_horario = r.id_horario AND x.fecha_retardo = r.fecha_retardo)),
         count(DISTINCT validacion_retardo)
  FROM retardo r GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'falta', id_horario, fecha_falta, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM falta x
                      WHERE x.id_horario = f.id_horario AND x.fecha_falta = f.fecha_falta)),
         count(DISTINCT validacion_falta)
  FROM falta f GROUP BY 1, 2, 3)
SELECT * FROM g WHERE n_rows > 1
"""

DUPLICATE_TERM_ROWS = """
WITH d AS (SELECT anio, periodo, count(*) AS n_rows, list_sort(list(id_periodo)) AS ids, min(id_periodo) AS chosen_id
           FROM periodos GROUP BY 1, 2 HAVING count(*) > 1)
SELECT anio, periodo, n_rows, ids, chosen_id,
       (SELECT count(*) FROM contenedor c WHERE c.id_periodo = d.chosen_id) AS containers,
       (SELECT count(*) FROM contenedor c WHERE list_contains(d.ids, c.id_periodo)
          AND c.id_periodo <> d.chosen_id) AS other_containers
FROM d
"""

PREDICTIONS_AUDIT = """
WITH p AS (
  SELECT *, CASE WHEN starts_with(resultado_prediccion, 'ALERTA:') THEN 'alerta'
                 WHEN resultado_prediccion = 'ALTA PROBABILIDAD DE FALTA HOY' THEN 'alta'
                 WHEN resultado_prediccion = 'PROBABLE FALTA HOY' THEN 'probable'
                 WHEN resultado_prediccion = 'POSIBLE RETARDO HOY' THEN 'retardo' ELSE 'otro' END AS kind
  FROM predicciones)
SELECT fecha_prediccion, kind, count(*) AS n_rows, count(DISTINCT id_horario) AS slots,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p x
                    WHERE x.fecha_prediccion = g.fecha_prediccion AND x.kind = g.kind)) AS repeated_rows
FROM p g GROUP BY 1, 2
"""

LATE_MINUTES_SUMMARY = """
WITH slot AS (SELECT id_horario, min(id_persona) AS id_persona FROM horario GROUP BY 1),
r AS (SELECT DISTINCT * FROM retardo WHERE validacion_retardo = 1)
SELECT s.id_persona, count(*) AS late_marks, count(DISTINCT (r.id_horario, r.fecha_retardo)) AS late_days,
       avg(r.minutos_retardo) AS avg_minutos, max(r.minutos_retardo) AS max_minutos
FROM r JOIN slot s USING (id_horario) GROUP BY 1
"""

ABSENCE_REASON_COUNTS = """
WITH slot AS (SELECT id_horario, min(id_escuela) AS id_escuela FROM horario GROUP BY 1),
f AS (SELECT s.id_escuela, f.id_horario, f.fecha_falta,
             NULLIF(trim(regexp_replace(lower(nfc_normalize(f.motivo)), '\\s+', ' ', 'g')), '') AS motivo_norm
      FROM falta f JOIN slot s USING (id_horario) WHERE f.validacion_falta = 1)
SELECT id_escuela, motivo_norm, count(DISTINCT (id_horario, fecha_falta)) AS absence_days, count(*) AS marks
FROM f GROUP BY 1, 2
"""

SUBSTITUTE_COVERAGE = """
WITH slot AS (SELECT id_horario, min(id_persona) AS teacher, min(id_escuela) AS id_escuela FROM horario GROUP BY 1),
s AS (SELECT sl.id_escuela, a.id_horario, a.fecha_asistencia,
             bool_or(a.id_persona IS NOT NULL) AS signed,
             bool_or(coalesce(a.id_persona <> sl.teacher, false)) AS other
      FROM asistencia a JOIN slot sl USING (id_horario) GROUP BY 1, 2, 3)
SELECT id_escuela, count(*) AS sessions, count(*) FILTER (WHERE signed) AS signed_sessions,
       count(*) FILTER (WHERE other) AS other_signed_sessions,
       (count(*) FILTER (WHERE other)) / NULLIF(count(*) FILTER (WHERE signed), 0) AS other_share
FROM s GROUP BY 1
"""

# The daily streaks recomputed for every run date from 2025-02-03 to 2025-06-27.
ALERT_BACKFILL = """
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-02-03', DATE '2025-06-27', INTERVAL 1 DAY) t(d)),
dc AS (
  SELECT days.as_of, (SELECT min(c.id_contenedor) FROM contenedor c WHERE c.id_periodo = (
           SELECT min(p.id_periodo) FROM periodos p WHERE p.anio = year(days.as_of)
             AND p.periodo = CASE WHEN month(days.as_of) BETWEEN 2 AND 7 THEN 2 ELSE 1 END)) AS id_contenedor
  FROM days),
slots AS (SELECT h.id_horario, h.id_persona, h.id_contenedor FROM horario h
          WHERE h.id_persona IN (SELECT id_persona FROM persona)),
facts AS (
  SELECT dc.as_of, s.id_persona, s.id_horario, a.fecha_asistencia
  FROM dc JOIN slots s ON s.id_contenedor = dc.id_contenedor
  JOIN asistencia a ON a.id_horario = s.id_horario AND a.fecha_asistencia >= dc.as_of - 28
  LEFT JOIN retardo r ON r.id_horario = s.id_horario AND r.fecha_retardo = a.fecha_asistencia
  LEFT JOIN falta f ON f.id_horario = s.id_horario AND f.fecha_falta = a.fecha_asistencia
  WHERE coalesce(a.validacion_asistencia = 1, false) = false AND coalesce(r.validacion_retardo = 1, false) = false
    AND f.validacion_falta = 1),
d AS (SELECT as_of, id_persona, id_horario, fecha_asistencia AS fecha, count(*) AS n FROM facts GROUP BY 1, 2, 3, 4),
g AS (SELECT *, CASE WHEN fecha - lag(fecha) OVER (PARTITION BY as_of, id_persona, id_horario ORDER BY fecha) > 7
                     THEN 1 ELSE 0 END AS nw FROM d),
r AS (SELECT *, sum(nw) OVER (PARTITION BY as_of, id_persona, id_horario ORDER BY fecha
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT as_of, id_persona, id_horario, CAST(sum(n) AS BIGINT) AS num_faltas, max(fecha) AS ultima_falta
FROM r GROUP BY as_of, id_persona, id_horario, run HAVING sum(n) >= 3
"""

TIMETABLE_CONFLICTS = f"""
WITH h AS (SELECT DISTINCT id_horario, id_persona, id_contenedor, dia_horario, hora_inicio, hora_fin FROM horario),
c AS (SELECT h.id_horario, h.id_persona, k.id_periodo, {_DAY_NUM} AS dia, hora_inicio, hora_fin
      FROM h JOIN contenedor k ON k.id_contenedor = h.id_contenedor)
SELECT a.id_horario, a.id_persona, a.id_periodo, count(*) AS overlaps
FROM c a JOIN c b ON a.id_persona = b.id_persona AND a.id_periodo = b.id_periodo AND a.dia = b.dia
  AND a.id_horario <> b.id_horario AND a.hora_inicio < b.hora_fin AND b.hora_inicio < a.hora_fin
GROUP BY ALL
"""

REFERENCE_SQL = {
    "timetable_conflicts": TIMETABLE_CONFLICTS,
    "current_term": CURRENT_TERM,
    "term_slots": TERM_SLOTS,
    "attendance_facts": ATTENDANCE_FACTS,
    "slot_statistics": SLOT_STATISTICS,
    "absence_runs": ABSENCE_RUNS,
    "absence_streaks": ABSENCE_STREAKS,
    "streak_alert_messages": STREAK_ALERT_MESSAGES,
    "recent_streak_alerts": RECENT_STREAK_ALERTS,
    "predictions_append": PREDICTIONS_APPEND,
    "alert_school_rejects": ALERT_SCHOOL_REJECTS,
    "risk_candidates": RISK_CANDIDATES,
    "input_checks": INPUT_CHECKS,
    "risk_training_set": RISK_TRAINING_SET,
    "slots_without_recent_records": SLOTS_WITHOUT_RECENT_RECORDS,
    "academic_term_calendar": ACADEMIC_TERM_CALENDAR,
    "session_outcomes_history": SESSION_OUTCOMES_HISTORY,
    "session_outcomes_merge": SESSION_OUTCOMES_HISTORY,
    "term_slot_statistics": TERM_SLOT_STATISTICS,
    "teacher_term_scorecard": TEACHER_TERM_SCORECARD,
    "school_term_rates": SCHOOL_TERM_RATES,
    "school_monthly_trend": SCHOOL_MONTHLY_TREND,
    "weekday_absence_profile": WEEKDAY_ABSENCE_PROFILE,
    "daily_school_attendance": DAILY_SCHOOL_ATTENDANCE,
    "absence_streaks_history": ABSENCE_STREAKS_HISTORY,
    "longest_absence_streak": LONGEST_ABSENCE_STREAK,
    "teacher_absence_episodes": TEACHER_ABSENCE_EPISODES,
    "teacher_leave_calendar": TEACHER_LEAVE_CALENDAR,
    "slot_rolling_absence_rate": SLOT_ROLLING_ABSENCE_RATE,
    "teacher_absence_top10": TEACHER_ABSENCE_TOP10,
    "school_absence_ranking": SCHOOL_ABSENCE_RANKING,
    "chronic_absence_teachers": CHRONIC_ABSENCE_TEACHERS,
    "container_coverage": CONTAINER_COVERAGE,
    "absence_transition_counts": ABSENCE_TRANSITION_COUNTS,
    "unlabelled_sessions": UNLABELLED_SESSIONS,
    "unknown_teacher_slots": UNKNOWN_TEACHER_SLOTS,
    "slots_without_school": SLOTS_WITHOUT_SCHOOL,
    "schedule_day_normalization": SCHEDULE_DAY_NORMALIZATION,
    "teacher_weekly_load": TEACHER_WEEKLY_LOAD,
    "off_schedule_sessions": OFF_SCHEDULE_SESSIONS,
    "conflicting_mark_sessions": CONFLICTING_MARK_SESSIONS,
    "invisible_absences": INVISIBLE_ABSENCES,
    "future_dated_marks": FUTURE_DATED_MARKS,
    "late_captured_marks": LATE_CAPTURED_MARKS,
    "orphan_mark_slots": ORPHAN_MARK_SLOTS,
    "mark_quarantine": MARK_QUARANTINE,
    "duplicate_marks": DUPLICATE_MARKS,
    "duplicate_term_rows": DUPLICATE_TERM_ROWS,
    "predictions_audit": PREDICTIONS_AUDIT,
    "late_minutes_summary": LATE_MINUTES_SUMMARY,
    "absence_reason_counts": ABSENCE_REASON_COUNTS,
    "substitute_coverage": SUBSTITUTE_COVERAGE,
    "alert_backfill": ALERT_BACKFILL,
}
