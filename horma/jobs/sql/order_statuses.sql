SELECT listed_status, lower(listed_status) AS plain_status
FROM (VALUES ('Pendiente'), ('Confirmado'), ('En camino'), ('Recibido'), ('Cancelado'))
    AS statuses (listed_status)
