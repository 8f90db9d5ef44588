SELECT * FROM folder_access
