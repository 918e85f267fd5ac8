SELECT * FROM cast_export
